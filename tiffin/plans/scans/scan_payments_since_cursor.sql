SELECT id, row_number() OVER (ORDER BY id) AS queue_position, event_ts, event_value
FROM outbox_events WHERE event_type = 'bonus_transaction' AND id > (FROM payment_cursor)
