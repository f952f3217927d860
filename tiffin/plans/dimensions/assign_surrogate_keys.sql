SELECT order_key, row_number() OVER (ORDER BY load_run, arrival) AS id, load_run
FROM (SELECT order_key, arrival, 1 AS load_run FROM early_current_orders
      UNION ALL
      SELECT order_key, arrival, 2 FROM current_orders ANTI JOIN early_current_orders USING (order_key))
