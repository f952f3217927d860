-- Without the surrogate id, whose values are open.
FROM (SELECT *, 1 AS load_run FROM early_known_couriers UNION ALL SELECT *, 2 FROM known_couriers)
QUALIFY load_run = min(load_run) OVER (PARTITION BY courier_key)
