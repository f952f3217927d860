WITH amounts AS (SELECT event_id, sum(total_sum) AS amount FROM payment_lines GROUP BY event_id)
SELECT time_bucket(INTERVAL 15 MINUTES, outbox_events.event_ts) AS window_start, count(*) AS event_count,
       count(event_id) AS payments, count(fault) AS faulty_payments,
       coalesce(sum(amount) FILTER (fault IS NULL), 0)::DECIMAL(19, 5) AS payment_sum, max(id) AS last_event_id
FROM outbox_events LEFT JOIN (payment_rows LEFT JOIN amounts USING (event_id)) ON event_id = id GROUP BY 1
