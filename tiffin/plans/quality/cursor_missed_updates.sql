SELECT collection, seq, object_id, update_ts,
       greatest(TIMESTAMP '2022-01-01', max(update_ts) OVER (
           PARTITION BY collection ORDER BY landed_ts
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS cursor_ts,
       coalesce(update_ts > TIMESTAMP '2022-01-01'
           AND update_ts = max(update_ts) OVER (PARTITION BY collection, object_id), false) AS is_current
FROM document_rows
QUALIFY update_ts IS NULL
     OR update_ts <= cursor_ts AND landed_ts = min(landed_ts) OVER (PARTITION BY collection, object_id, update_ts)
