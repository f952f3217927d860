WITH objects AS (
    SELECT 'couriers' AS source, landed_ts, doc FROM courier_objects
    UNION ALL SELECT 'deliveries', landed_ts, doc FROM delivery_objects
    UNION ALL SELECT 'outbox:' || event_type, landed_ts, doc FROM outbox_events)
SELECT source, json_key,
       CASE WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind) WHEN kind = 'VARCHAR' THEN 'string'
            ELSE 'number' END AS json_type,
       count(*) AS payloads, min(landed_ts) AS first_landed_ts, max(landed_ts) AS last_landed_ts
FROM (SELECT source, landed_ts, unnest(json_keys(doc)) AS json_key, unnest(json_type(doc, '$.*')) AS kind FROM objects)
GROUP BY ALL
