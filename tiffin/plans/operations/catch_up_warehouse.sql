WITH numbered AS (
    SELECT *, rank() OVER (PARTITION BY collection ORDER BY update_ts) <= 10000 AS in_first_batch
    FROM document_rows WHERE update_ts > TIMESTAMP '2022-01-01'),
staged AS (
    FROM (SELECT 'after_stop' AS stage, * FROM numbered WHERE in_first_batch
          UNION ALL SELECT 'caught_up', * FROM numbered)
    QUALIFY row_number() OVER (PARTITION BY stage, collection, object_id ORDER BY update_ts DESC, seq DESC) = 1),
progress AS (
    SELECT stage, 'stg.ordersystem_' || collection AS table_name, count(seq) AS row_count,
           NULL::DECIMAL(19, 5) AS payout_sum, coalesce(max(update_ts), TIMESTAMP '2022-01-01') AS cursor_ts,
           coalesce(sum(seq), 0)::DECIMAL(38, 0) AS seq_sum
    FROM (SELECT stage, unnest(['orders', 'restaurants', 'users']) AS collection
          FROM (VALUES ('after_stop'), ('caught_up')) AS named(stage))
    LEFT JOIN staged USING (stage, collection) GROUP BY stage, collection)
FROM progress
UNION ALL
SELECT 'caught_up', *, NULL, NULL FROM table_counts ANTI JOIN progress USING (table_name)
