SELECT order_key, seq AS source_seq, update_ts, order_status, order_date, restaurant_key, user_key, cost
FROM current_orders
