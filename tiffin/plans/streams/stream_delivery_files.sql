SELECT delivery_key, seq AS source_seq, order_key, courier_key, order_ts, delivery_ts, address, rate,
    delivery_sum, tip_sum
FROM delivery_rows SEMI JOIN known_orders USING (order_key) SEMI JOIN known_couriers USING (courier_key)
WHERE fault IS NULL
QUALIFY seq = max(seq) OVER (PARTITION BY delivery_key)
