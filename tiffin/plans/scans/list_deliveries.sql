SELECT delivery_key, row_number() OVER (ORDER BY delivery_key) AS list_position, restaurant_key, order_key, courier_key,
       delivery_ts, rate, delivery_sum
FROM sound_deliveries JOIN sound_orders USING (order_key)
WHERE restaurant_key = (SELECT restaurant_key FROM sound_orders GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
  AND delivery_ts >= '2024-01-01' AND delivery_ts < '2024-03-01'
