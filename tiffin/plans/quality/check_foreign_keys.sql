SELECT *, count(*) AS orphans
FROM (SELECT 'order_restaurant' AS relation, restaurant_key AS missing_key
      FROM sound_orders ANTI JOIN known_restaurants USING (restaurant_key)
      UNION ALL SELECT 'order_user', user_key FROM sound_orders ANTI JOIN known_users USING (user_key)
      UNION ALL SELECT 'payment_order', order_key FROM sound_payments ANTI JOIN known_orders USING (order_key)
      UNION ALL SELECT 'line_product', product_key
                FROM payment_lines SEMI JOIN sound_payments USING (event_id) ANTI JOIN known_entries USING (product_key)
      UNION ALL SELECT 'delivery_order', order_key FROM sound_deliveries ANTI JOIN known_orders USING (order_key)
      UNION ALL SELECT 'delivery_courier', courier_key FROM sound_deliveries
          ANTI JOIN known_couriers USING (courier_key))
GROUP BY ALL
