SELECT *, 1 AS last_run FROM (FROM stored_settlement INTERSECT FROM early_settlement)
UNION ALL
SELECT *, 2 FROM (FROM stored_settlement EXCEPT FROM early_settlement)
