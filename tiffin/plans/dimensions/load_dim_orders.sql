-- Without the surrogate id, whose values are open.
SELECT order_key, order_status, user_key, restaurant_key, order_ts, min(run) OVER (PARTITION BY order_key) AS first_run
FROM (SELECT *, 1 AS run FROM early_known_orders
      UNION ALL
      SELECT *, 2 FROM sound_orders
      WHERE restaurant_key IN (
          SELECT restaurant_key FROM (FROM early_known_restaurants UNION ALL FROM known_restaurants))
        AND user_key IN (SELECT user_key FROM (FROM early_known_users UNION ALL FROM known_users)))
QUALIFY run = max(run) OVER (PARTITION BY order_key)
