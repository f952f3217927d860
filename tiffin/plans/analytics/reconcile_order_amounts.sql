WITH paid AS (SELECT order_key, sum(total_sum)::DECIMAL(19, 5) AS lines_sum FROM sale_lines GROUP BY ALL),
delivered AS (
    SELECT order_key, count(*) AS trips, sum(delivery_sum)::DECIMAL(14, 2) AS delivery_sum FROM known_deliveries
        GROUP BY ALL)
SELECT order_key, cost AS order_cost, lines_sum, coalesce(trips, 0) AS deliveries, delivery_sum,
       CASE WHEN cost IS NULL THEN 'no_cost' WHEN lines_sum IS NULL THEN 'no_payment'
            WHEN lines_sum <> cost THEN 'payment_differs' WHEN trips IS NULL THEN 'no_delivery'
            WHEN trips > 1 THEN 'several_deliveries' WHEN delivery_sum <> round(cost, 2) THEN 'delivery_differs'
            ELSE 'ok' END AS verdict
FROM known_orders LEFT JOIN paid USING (order_key) LEFT JOIN delivered USING (order_key) WHERE order_status = 'CLOSED'
