-- Without the surrogate id, whose values are open.
SELECT ts, year(ts)::INTEGER AS ts_year, month(ts)::INTEGER AS ts_month, day(ts)::INTEGER AS ts_day,
       strftime(ts, '%H:%M:%S') AS ts_time, ts::DATE AS ts_date, min(run) AS load_run
FROM (SELECT order_ts AS ts, 1 AS run FROM early_sound_orders UNION ALL SELECT order_ts, 2 FROM sound_orders)
GROUP BY ts
