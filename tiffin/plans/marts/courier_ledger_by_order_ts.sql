SELECT courier_key, order_ts, settlement_year, settlement_month, courier_name, orders_count,
       total::DECIMAL(14, 2) AS orders_total_sum,
       (sign(rate_sum) * ((200 * abs(rate_sum) + orders_count) // (2 * orders_count)) * 0.01)::DECIMAL(4, 2)
           AS rate_avg,
       (0.25 * total)::DECIMAL(14, 2) AS order_processing_fee,
       greatest(share * total, minimum)::DECIMAL(14, 2) AS courier_order_sum,
       tips::DECIMAL(14, 2) AS courier_tips_sum,
       (greatest(share * total, minimum) + 0.95 * tips)::DECIMAL(14, 2) AS courier_reward_sum
FROM (SELECT courier_key, order_ts, settlement_year, settlement_month, courier_name, count(*) AS orders_count,
             sum(delivery_sum) AS total, sum(rate)::BIGINT AS rate_sum, sum(tip_sum) AS tips
      FROM known_deliveries GROUP BY ALL)
JOIN pay_tiers ON coalesce(rate_sum >= from_rating * orders_count, true)
              AND coalesce(rate_sum < below_rating * orders_count, true)
