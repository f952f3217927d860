-- Without the surrogate id, whose values are open.
SELECT delivery_key, order_key, courier_key, order_ts, delivery_ts, address, rate, delivery_sum, tip_sum,
       min(run) OVER (PARTITION BY delivery_key) AS first_run
FROM (SELECT *, 1 AS run FROM early_known_deliveries
      UNION ALL BY NAME
      SELECT *, 2 AS run FROM sound_deliveries
      WHERE order_key IN (SELECT order_key FROM (FROM early_known_orders UNION ALL FROM known_orders))
        AND courier_key IN (SELECT courier_key FROM (FROM early_known_couriers UNION ALL FROM known_couriers)))
QUALIFY run = max(run) OVER (PARTITION BY delivery_key)
