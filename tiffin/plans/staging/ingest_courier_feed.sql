-- Without the surrogate id, whose values are open.
FROM (SELECT 'couriers' AS feed, courier_key AS object_id, seq AS source_seq, payload AS object_value
      FROM courier_rows JOIN courier_feed USING (seq)
      UNION ALL
      SELECT 'deliveries', delivery_key, seq, payload FROM delivery_rows JOIN delivery_feed USING (seq))
WHERE object_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, object_id ORDER BY source_seq DESC) = 1
