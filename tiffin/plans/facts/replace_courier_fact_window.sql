SELECT *, false AS reloaded FROM early_courier_fact WHERE order_ts NOT BETWEEN '2024-02-29' AND '2024-03-01'
UNION ALL
SELECT *, true FROM courier_fact WHERE order_ts BETWEEN '2024-02-29' AND '2024-03-01'
