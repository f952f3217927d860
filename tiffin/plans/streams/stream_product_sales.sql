SELECT order_key, product_key, event_id, quantity, price, total_sum, bonus_payment, bonus_grant FROM sale_lines
