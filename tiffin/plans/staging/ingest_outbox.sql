WITH first_run AS (FROM outbox_events WHERE id > -1 AND landed_ts < '2024-03-01')
SELECT id, event_ts, event_type, event_value, 1 AS load_run FROM first_run
UNION ALL
SELECT id, event_ts, event_type, event_value, 2 FROM outbox_events
WHERE id > (SELECT coalesce(max(id), -1) FROM first_run)
