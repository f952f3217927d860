SELECT restaurant_key, (row_number() OVER periods)::INTEGER AS version_no, restaurant_name, update_ts AS active_from,
       coalesce(lead(update_ts) OVER periods, TIMESTAMP '2099-12-31') AS active_to,
       lead(update_ts) OVER periods IS NULL AS is_current
FROM (FROM restaurant_states
      QUALIFY restaurant_name IS DISTINCT FROM lag(restaurant_name)
          OVER (PARTITION BY restaurant_key ORDER BY update_ts))
WINDOW periods AS (PARTITION BY restaurant_key ORDER BY update_ts)
