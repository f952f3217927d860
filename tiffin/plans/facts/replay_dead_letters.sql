SELECT order_key, product_key, event_id, quantity, total_sum, bonus_payment, bonus_grant, replayed
FROM (SELECT *, false AS replayed FROM early_known_payments
      UNION ALL
      SELECT *, true FROM early_sound_payments
      ANTI JOIN early_known_payments USING (event_id) SEMI JOIN known_payments USING (event_id))
JOIN payment_lines USING (event_id)
QUALIFY row_number() OVER (PARTITION BY order_key, product_key ORDER BY event_id DESC, line_position DESC) = 1
