WITH mark AS (SELECT max(order_ts) FROM early_courier_fact)
SELECT *, (FROM mark) AS high_water
FROM (SELECT *, 1 AS load_run FROM early_courier_fact
      UNION ALL
      SELECT *, 2 FROM courier_fact WHERE coalesce(order_ts > (FROM mark), true) AND order_ts <= '2024-04-01')
QUALIFY load_run = max(load_run) OVER (PARTITION BY delivery_key, courier_key, order_key)
