WITH workflows AS (
    SELECT workflow_key,
           CASE WHEN by_id THEN coalesce(last_loaded_id, -1) END AS old_id,
           CASE WHEN NOT by_id THEN coalesce(last_loaded_ts, TIMESTAMP '2022-01-01') END AS old_ts
    FROM (VALUES ('outbox_to_stg', true), ('ranks_to_stg', true), ('orders_to_stg', false),
                 ('restaurants_to_stg', false), ('users_to_stg', false)) AS named(workflow_key, by_id)
    LEFT JOIN saved_cursors USING (workflow_key)),
positions AS (
    SELECT 'outbox_to_stg' AS workflow, id, NULL::TIMESTAMP AS ts FROM bonus_outbox
    UNION ALL SELECT 'ranks_to_stg', id, NULL FROM bonus_ranks
    UNION ALL SELECT collection || '_to_stg', NULL, update_ts FROM document_rows)
SELECT workflow_key, count(*) FILTER (id > old_id OR ts > old_ts) AS new_rows,
       old_id, greatest(old_id, max(id)) AS new_id, old_ts, greatest(old_ts, max(ts)) AS new_ts
FROM workflows LEFT JOIN positions ON workflow = workflow_key GROUP BY workflow_key, old_id, old_ts
