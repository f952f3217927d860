SELECT event_id, line_position, bonus_user_id, order_key, paid_order_ts AS order_ts, product_key, product_name, price,
       quantity, total_sum, bonus_payment, bonus_grant
FROM sound_payments JOIN payment_lines USING (event_id)
