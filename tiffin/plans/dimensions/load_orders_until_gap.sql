WITH first_run AS (
    FROM early_sound_orders
    WHERE arrival < ALL (SELECT arrival FROM early_sound_orders ANTI JOIN early_known_orders USING (order_key))),
queue AS (FROM sound_orders WHERE arrival > (SELECT coalesce(max(arrival), -1) FROM first_run)),
second_run AS (
    FROM queue WHERE arrival < ALL (
        SELECT arrival FROM queue
        WHERE restaurant_key NOT IN (
                SELECT restaurant_key FROM (FROM early_known_restaurants UNION ALL FROM known_restaurants))
           OR user_key NOT IN (SELECT user_key FROM (FROM early_known_users UNION ALL FROM known_users))))
SELECT order_key, arrival AS arrival_seq, order_status, user_key, restaurant_key, order_ts, load_run
FROM (SELECT *, 1 AS load_run FROM first_run UNION ALL SELECT *, 2 FROM second_run)
