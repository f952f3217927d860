WITH RECURSIVE backlog AS (
    SELECT *, row_number() OVER by_time AS row_no, count(*) OVER by_time AS rows_through,
           count(*) OVER (PARTITION BY collection) AS total
    FROM document_rows WHERE update_ts > TIMESTAMP '2022-01-01'
    WINDOW by_time AS (PARTITION BY collection ORDER BY update_ts)),
batches AS (
    SELECT DISTINCT collection, 0 AS batch_no, NULL::TIMESTAMP AS cursor_before, TIMESTAMP '2022-01-01' AS cursor_after,
           0::BIGINT AS rows_done
    FROM backlog
    UNION ALL
    SELECT collection, batch_no + 1, cursor_after, update_ts, rows_through
    FROM batches JOIN backlog USING (collection) WHERE rows_done < total AND row_no = least(rows_done + 10000, total)),
placed AS (
    SELECT *, min(batch_no) OVER (PARTITION BY collection, object_id) AS first_batch
    FROM batches JOIN backlog USING (collection) WHERE update_ts > cursor_before AND update_ts <= cursor_after)
SELECT collection, batch_no, cursor_before, cursor_after, count(*) AS rows_read, count(DISTINCT object_id) AS objects,
       count(DISTINCT object_id) FILTER (batch_no = first_batch) AS new_objects
FROM placed GROUP BY ALL
