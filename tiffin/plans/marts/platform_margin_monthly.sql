SELECT *, (fee_sum + tips_sum - courier_payout)::DECIMAL(19, 5) AS margin
FROM (SELECT settlement_year, settlement_month, sum(sales)::DECIMAL(19, 5) AS sales_sum,
             sum(fee)::DECIMAL(19, 5) AS fee_sum, sum(to_restaurant)::DECIMAL(19, 5) AS restaurant_payout,
             sum(tips)::DECIMAL(19, 5) AS tips_sum, sum(to_courier)::DECIMAL(19, 5) AS courier_payout
      FROM (SELECT year(settlement_date)::INTEGER AS settlement_year,
          month(settlement_date)::INTEGER AS settlement_month,
                   orders_total_sum AS sales, order_processing_fee AS fee, restaurant_reward_sum AS to_restaurant,
                   0 AS tips, 0 AS to_courier
            FROM settlement
            UNION ALL
            SELECT settlement_year, settlement_month, 0, 0, 0, courier_tips_sum, courier_reward_sum FROM ledger)
      GROUP BY ALL)
