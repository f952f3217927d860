WITH states AS (
    FROM order_versions WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_key, update_ts ORDER BY seq DESC) = 1),
spells AS (
    FROM states QUALIFY order_status IS DISTINCT FROM lag(order_status)
        OVER (PARTITION BY order_key ORDER BY update_ts)),
moves AS (
    SELECT restaurant_key, lag(order_status) OVER life AS from_status, order_status AS to_status,
           epoch_us(update_ts) - epoch_us(lag(update_ts) OVER life) AS micros
    FROM spells WINDOW life AS (PARTITION BY order_key ORDER BY update_ts))
SELECT restaurant_key, from_status, to_status, count(*) AS transitions, sum(micros) / 1e6 / count(*) AS mean_seconds,
       max(micros) / 1e6 AS max_seconds
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL
