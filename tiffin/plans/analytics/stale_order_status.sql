SELECT restaurant_key, loaded_status, order_status AS latest_status, count(*) AS orders_count,
       coalesce(sum(cost), 0)::DECIMAL(19, 5) AS cost_sum,
       CASE 'CLOSED' WHEN order_status THEN 'underpaid' WHEN loaded_status THEN 'overpaid' ELSE 'none' END AS effect
FROM (SELECT *, first_value(order_status) OVER (PARTITION BY order_key ORDER BY seq) AS loaded_status
      FROM order_versions WHERE fault IS NULL
      QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC, seq DESC) = 1)
WHERE loaded_status <> order_status GROUP BY restaurant_key, loaded_status, order_status
