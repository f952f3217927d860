WITH job_dates AS (
    SELECT generate_series AS midnight
        FROM generate_series(TIMESTAMP '2023-12-02', TIMESTAMP '2024-04-01', INTERVAL 1 DAY)),
inserted AS (
    FROM delivery_rows AS candidate JOIN job_dates ON order_ts BETWEEN midnight - INTERVAL 1 DAY AND midnight
    WHERE fault IS NULL AND seq = (SELECT max(seen.seq) FROM delivery_rows AS seen
                                   WHERE seen.delivery_key = candidate.delivery_key
                                     AND seen.landed_ts < midnight + INTERVAL 1 DAY))
SELECT delivery_key, order_key, courier_key, courier_name, order_ts, delivery_ts,
       delivery_sum::DECIMAL(19, 5) AS delivery_price, rate, tip_sum::DECIMAL(19, 5) AS tip_sum,
           midnight::DATE AS job_date
FROM inserted JOIN known_couriers USING (courier_key)
WHERE order_key IN (SELECT order_key FROM known_orders)
  AND NOT EXISTS (FROM job_dates AS later
                  WHERE later.midnight > inserted.midnight AND order_ts >= later.midnight - INTERVAL 1 DAY)
