SELECT event_id, seq AS delivery_seq, order_key, delivery_key, courier_key,
       (epoch_us(delivery_ts) - epoch_us(event_ts)) / 1e6 AS seconds_to_door
FROM sound_payments JOIN delivery_rows USING (order_key)
WHERE delivery_rows.fault IS NULL AND delivery_ts BETWEEN event_ts AND event_ts + INTERVAL 3 HOURS
