SELECT listing, object_id, name, ahead - ahead % 50 AS page_offset, (ahead % 50 + 1)::INTEGER AS page_position
FROM (SELECT 'couriers' AS listing, courier_key AS object_id, courier_name AS name,
             row_number() OVER (ORDER BY courier_key) - 1 AS ahead
      FROM known_couriers
      UNION ALL
      SELECT 'restaurants', restaurant_key, restaurant_name,
             row_number() OVER (ORDER BY restaurant_name DESC, restaurant_key) - 1
      FROM known_restaurants)
