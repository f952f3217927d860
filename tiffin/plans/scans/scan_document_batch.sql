SELECT collection, seq, object_id, update_ts,
       row_number() OVER (PARTITION BY collection ORDER BY update_ts, seq) AS batch_position
FROM document_rows LEFT JOIN saved_cursors ON workflow_key = collection || '_to_stg'
WHERE update_ts > coalesce(last_loaded_ts, TIMESTAMP '2022-01-01')
QUALIFY rank() OVER (PARTITION BY collection ORDER BY update_ts) <= 10000
