SELECT restaurant_key, menu_position, product_key, product_name, product_price, active_from, active_to, load_run
FROM (SELECT *, 1 AS load_run FROM early_known_entries WHERE arrival > -1
      UNION ALL
      SELECT *, 2 FROM known_entries ANTI JOIN (FROM early_known_entries WHERE arrival > -1) USING (product_key)
      WHERE arrival > (SELECT greatest(max(arrival), -1) FROM early_known_restaurants))
