WITH target AS (SELECT seq, order_key FROM early_current_orders),
batch AS (SELECT seq, order_key FROM order_versions WHERE landed_ts >= '2024-03-01'),
survivors AS (
    SELECT 'replace' AS policy, max(seq) AS seq FROM batch GROUP BY order_key
    UNION ALL SELECT 'replace', seq FROM target ANTI JOIN batch USING (order_key)
    UNION ALL SELECT 'keep_first', seq FROM target
    UNION ALL SELECT 'keep_first', min(seq) FROM batch ANTI JOIN target USING (order_key) GROUP BY order_key
    UNION ALL SELECT 'append', seq FROM target
    UNION ALL SELECT 'append', seq FROM batch)
SELECT policy, seq, object_id, update_ts, final_status, cost FROM survivors JOIN order_docs USING (seq)
