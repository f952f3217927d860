SELECT restaurant_key, menu_position, product_key, product_name, product_price, category, active_from, is_sound
FROM current_restaurants JOIN all_entries USING (seq)
