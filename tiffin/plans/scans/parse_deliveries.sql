SELECT delivery_key, order_key, courier_key, address, order_ts, delivery_ts, rate, delivery_sum, tip_sum, bad_keys
FROM current_deliveries
