SELECT delivery_key, courier_key, order_key, order_ts, delivery_sum, tip_sum,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN courier_key NOT IN (SELECT courier_key FROM known_couriers) THEN 'unknown_courier'
            ELSE 'unknown_order' END AS reason
FROM current_deliveries ANTI JOIN known_deliveries USING (delivery_key)
