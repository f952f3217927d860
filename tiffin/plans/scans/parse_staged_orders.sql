SELECT order_key, order_status, restaurant_key, user_key, order_ts, date_trunc('second', update_ts) AS update_ts, cost,
       note, len(order_items)::INTEGER AS item_count
FROM current_orders
