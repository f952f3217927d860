SELECT *, (sum(reward_sum) OVER (PARTITION BY restaurant_key ORDER BY month_start))::DECIMAL(19, 5) AS reward_to_date
FROM (SELECT restaurant_key, date_trunc('month', order_date)::DATE AS month_start,
             count(DISTINCT order_date::DATE) AS trading_days, count(DISTINCT order_key) AS orders_count,
             count(DISTINCT user_key) AS customers, sum(total_sum)::DECIMAL(19, 5) AS total_sum,
             sum(bonus_payment)::DECIMAL(19, 5) AS bonus_payment_sum,
             sum(0.75 * total_sum - bonus_payment)::DECIMAL(19, 5) AS reward_sum
      FROM closed_lines GROUP BY ALL)
