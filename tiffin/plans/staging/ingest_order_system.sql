-- Without the surrogate id, whose values are open.
WITH first_run AS (FROM early_document_rows WHERE update_ts > TIMESTAMP '2022-01-01'),
cursors AS (SELECT collection, max(update_ts) AS reached FROM first_run GROUP BY collection),
rows_read AS (
    FROM first_run
    UNION ALL
    SELECT document_rows.* FROM document_rows LEFT JOIN cursors USING (collection)
    WHERE update_ts > coalesce(reached, TIMESTAMP '2022-01-01'))
SELECT collection, object_id, seq AS source_seq, update_ts, object_value
FROM rows_read JOIN document_texts USING (collection, seq)
QUALIFY row_number() OVER (PARTITION BY collection, object_id ORDER BY update_ts DESC, seq DESC) = 1
