WITH items AS (
    SELECT 'order_docs' AS source, landed_ts, update_ts AS source_ts FROM order_versions
    UNION ALL SELECT 'restaurant_docs', landed_ts, update_ts FROM restaurant_versions
    UNION ALL SELECT 'user_docs', landed_ts, update_ts FROM user_versions
    UNION ALL SELECT 'bonus_outbox', landed_ts, event_ts FROM outbox_events
    UNION ALL SELECT 'delivery_feed', landed_ts, delivery_ts FROM delivery_rows WHERE fault IS NULL)
SELECT source, landed_ts::DATE AS landed_date, count(*) AS landed_rows,
       count(*) FILTER (landed_ts > source_ts + INTERVAL 15 MINUTES) AS late_rows,
       max(epoch_us(landed_ts) - epoch_us(source_ts)) / 1e6 AS max_lag_seconds,
       max(max(source_ts)) OVER (PARTITION BY source ORDER BY landed_ts::DATE) AS high_water
FROM items GROUP BY source, landed_ts::DATE
