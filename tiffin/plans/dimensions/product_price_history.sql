SELECT restaurant_key, product_key, min(update_ts) AS active_from,
       arg_max(coalesce(next_ts, TIMESTAMP '2099-12-31'), state_no) AS active_to, product_name, product_price
FROM (SELECT *, state_no - row_number() OVER (
                    PARTITION BY restaurant_key, product_key, product_name, product_price ORDER BY state_no) AS streak
      FROM restaurant_states JOIN offers USING (seq))
GROUP BY restaurant_key, product_key, product_name, product_price, streak
