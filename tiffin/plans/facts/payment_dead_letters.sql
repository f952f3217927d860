WITH skipped AS (
    SELECT event_id, order_key,
           CASE WHEN order_key IN (SELECT order_key FROM known_orders) THEN 'unknown_product' ELSE 'unknown_order' END
               AS reason,
           coalesce(event_id < (SELECT max(event_id) FROM known_payments), false) AS passed_by_cursor
    FROM sound_payments ANTI JOIN known_payments USING (event_id))
SELECT event_id, order_key, reason, count(line_position)::INTEGER AS line_count,
       (count(line_position) FILTER (product_key NOT IN (SELECT product_key FROM known_entries)))::INTEGER
           AS unknown_lines,
       coalesce(sum(total_sum), 0)::DECIMAL(19, 5) AS amount, passed_by_cursor
FROM skipped LEFT JOIN payment_lines USING (event_id) GROUP BY event_id, order_key, reason, passed_by_cursor
