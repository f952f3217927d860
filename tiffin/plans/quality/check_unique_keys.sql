SELECT *, count(*) AS occurrences
FROM (SELECT 'delivery_order' AS rule, order_key AS key_value, '' AS second_value FROM sound_deliveries
      UNION ALL SELECT 'product', product_key, '' FROM known_entries
      UNION ALL SELECT 'bonus_user', order_user_id, '' FROM bonus_users WHERE order_user_id IS NOT NULL
      UNION ALL SELECT 'order_product', order_key, product_key FROM sound_payments JOIN payment_lines USING (event_id))
GROUP BY ALL HAVING count(*) > 1
