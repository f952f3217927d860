-- Without the surrogate id, whose values are open.
SELECT product_key, restaurant_key, product_name, product_price, active_from, active_to, load_run
FROM (SELECT *, 1 AS load_run FROM early_known_entries UNION ALL SELECT *, 2 FROM known_entries)
QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY load_run, arrival, menu_position) = 1
