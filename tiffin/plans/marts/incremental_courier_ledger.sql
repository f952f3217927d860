SELECT courier_key, settlement_year, settlement_month, courier_name, orders_count,
       total::DECIMAL(14, 2) AS orders_total_sum,
       (sign(rate_sum) * ((200 * abs(rate_sum) + orders_count) // (2 * orders_count)) * 0.01)::DECIMAL(4, 2)
           AS rate_avg,
       (0.25 * total)::DECIMAL(14, 2) AS order_processing_fee,
       greatest(share * total, minimum)::DECIMAL(14, 2) AS courier_order_sum,
       tips::DECIMAL(14, 2) AS courier_tips_sum,
       (greatest(share * total, minimum) + 0.95 * tips)::DECIMAL(14, 2) AS courier_reward_sum,
       last_run
FROM (SELECT *, 1 AS last_run FROM (FROM stored_courier_months INTERSECT FROM early_courier_months)
      UNION ALL
      SELECT *, 2 FROM (FROM stored_courier_months EXCEPT FROM early_courier_months))
