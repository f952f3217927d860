-- Without the surrogate id, whose values are open.
SELECT restaurant_key, restaurant_name, date_trunc('second', update_ts) AS active_from,
       TIMESTAMP '2099-12-31' AS active_to, load_run
FROM (SELECT *, 1 AS load_run FROM early_known_restaurants UNION ALL SELECT *, 2 FROM known_restaurants)
QUALIFY load_run = min(load_run) OVER (PARTITION BY restaurant_key)
