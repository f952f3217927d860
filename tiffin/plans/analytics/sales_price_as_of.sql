WITH dated AS (
    SELECT sale_lines.*, seq FROM sale_lines ASOF LEFT JOIN restaurant_states
        ON sale_lines.restaurant_key = restaurant_states.restaurant_key AND order_date >= update_ts)
SELECT order_key, product_key, restaurant_key, quantity, price AS charged_price, product_price AS menu_price,
       ((price - product_price) * quantity)::DECIMAL(19, 5) AS overcharge
FROM dated LEFT JOIN offers USING (seq, product_key)
