WITH stages AS (
    FROM (VALUES ('first_batch', false), ('after_stop', false), ('after_restart', true), ('after_rerun', true))
        AS named(stage, complete)),
loaded AS (FROM stages JOIN known_payments ON complete OR event_id <= (FROM payment_cursor)),
facts AS (
    FROM loaded JOIN payment_lines USING (event_id)
    QUALIFY row_number()
        OVER (PARTITION BY stage, order_key, product_key ORDER BY event_id DESC, line_position DESC) = 1)
SELECT stage, count(event_id) AS fact_rows, coalesce(sum(total_sum), 0)::DECIMAL(19, 5) AS total_sum,
       (SELECT coalesce(max(event_id), -1) FROM loaded WHERE loaded.stage = stages.stage) AS cursor_id
FROM stages LEFT JOIN facts USING (stage) GROUP BY stages.stage
