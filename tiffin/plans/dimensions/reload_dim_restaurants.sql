-- Without the surrogate id, whose values are open.
SELECT restaurant_key, restaurant_name, update_ts AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM known_restaurants
