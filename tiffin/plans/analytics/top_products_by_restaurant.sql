SELECT restaurant_key, month_start,
       (row_number() OVER (PARTITION BY restaurant_key, month_start ORDER BY revenue DESC, product_key))::INTEGER
           AS sales_rank,
       product_key, revenue, units, orders_count
FROM (SELECT restaurant_key, date_trunc('month', order_date)::DATE AS month_start, product_key,
             sum(total_sum)::DECIMAL(19, 5) AS revenue, sum(quantity)::BIGINT AS units,
             count(DISTINCT order_key) AS orders_count
      FROM closed_lines GROUP BY ALL)
QUALIFY sales_rank <= 5
