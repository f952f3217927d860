FROM (SELECT 'order_docs' AS source, seq AS row_id, landed_ts, fault FROM order_versions
      UNION ALL SELECT 'restaurant_docs', seq, landed_ts, fault FROM restaurant_versions
      UNION ALL SELECT 'user_docs', seq, landed_ts, fault FROM user_versions
      UNION ALL SELECT 'bonus_outbox', event_id, landed_ts, fault FROM payment_rows
      UNION ALL SELECT 'courier_feed', seq, landed_ts, fault FROM courier_rows
      UNION ALL SELECT 'delivery_feed', seq, landed_ts, fault FROM delivery_rows)
WHERE fault IS NOT NULL
