WITH batches AS (
    SELECT landed_ts, count(*) AS rows_read, count(fault) AS faulty_rows,
           min(seq) FILTER (fault IS NOT NULL) AS first_faulty_seq, count(fault) = 0 AS committed
    FROM delivery_rows GROUP BY landed_ts),
stored AS (
    SELECT min(landed_ts) AS stored_at FROM delivery_rows JOIN batches USING (landed_ts)
    WHERE committed GROUP BY delivery_key)
SELECT batches.*, (sum(coalesce(new_keys, 0)) OVER (ORDER BY landed_ts))::BIGINT AS table_rows
FROM batches LEFT JOIN (SELECT stored_at, count(*) AS new_keys FROM stored GROUP BY 1) ON stored_at = landed_ts
