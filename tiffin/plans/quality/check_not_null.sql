WITH required AS (
    SELECT source, unnest(fields) AS field FROM (VALUES
        ('order_docs', ['update_ts', 'order_date', 'final_status', 'restaurant.id', 'order_user.id']),
        ('restaurant_docs', ['update_ts', 'name']),
        ('user_docs', ['update_ts', 'name', 'login']),
        ('courier_feed', ['_id', 'name']),
        ('delivery_feed', ['delivery_id', 'order_id', 'courier_id', 'order_ts', 'delivery_ts', 'address',
            'rate', 'sum']),
        ('bonus_outbox', ['user_id', 'order_id', 'order_date', 'product_payments'])) AS listed(source, fields)),
checked AS (
    SELECT 'order_docs' AS source, seq AS row_id, to_json(order_docs) AS doc FROM order_docs
    UNION ALL SELECT 'restaurant_docs', seq, to_json(restaurant_docs) FROM restaurant_docs
    UNION ALL SELECT 'user_docs', seq, to_json(user_docs) FROM user_docs
    UNION ALL SELECT 'courier_feed', seq, doc FROM courier_objects
    UNION ALL SELECT 'delivery_feed', seq, doc FROM delivery_objects
    UNION ALL SELECT 'bonus_outbox', id, doc FROM bonus_outbox JOIN outbox_events USING (id, event_type)
              WHERE event_type = 'bonus_transaction')
SELECT source, field, count(doc) AS rows_checked, count(doc) FILTER (lacking) AS violations,
       min(row_id) FILTER (lacking) AS first_row
FROM (SELECT *, doc IS NOT NULL AND (doc ->> ('$.' || field)) IS NULL AS lacking
      FROM required LEFT JOIN checked USING (source))
GROUP BY ALL
