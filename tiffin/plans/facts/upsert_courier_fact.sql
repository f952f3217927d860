SELECT * EXCLUDE (run), min(run) OVER same_row AS first_run, run AS last_run
FROM (SELECT *, 1 AS run FROM early_courier_fact UNION ALL SELECT *, 2 FROM courier_fact)
WINDOW same_row AS (PARTITION BY delivery_key, courier_key, order_key)
QUALIFY run = max(run) OVER same_row
