SELECT delivery_key, order_key, courier_key, courier_name, order_ts, delivery_ts, address, rate, delivery_sum, tip_sum,
       order_ts BETWEEN '2024-02-29' AND '2024-03-01' AS in_fact
FROM known_deliveries
