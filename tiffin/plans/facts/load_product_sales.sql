WITH second_run AS (
    FROM sound_payments
    WHERE event_id > (SELECT greatest(max(event_id), -1) FROM early_known_payments)
      AND order_key IN (SELECT order_key FROM (FROM early_known_orders UNION ALL FROM known_orders))
      AND event_id NOT IN (SELECT event_id FROM payment_lines
                           ANTI JOIN (FROM early_known_entries UNION ALL FROM known_entries) USING (product_key)))
SELECT order_key, product_key, event_id, quantity, price, total_sum, bonus_payment, bonus_grant, load_run
FROM (SELECT *, 1 AS load_run FROM early_known_payments WHERE event_id > -1 UNION ALL SELECT *, 2 FROM second_run)
JOIN payment_lines USING (event_id)
QUALIFY row_number() OVER (PARTITION BY order_key, product_key ORDER BY event_id DESC, line_position DESC) = 1
