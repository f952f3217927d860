WITH stored(table_name, row_key, second_key, texts, amount) AS (
    SELECT 'dds.dm_restaurants', restaurant_key, '', [restaurant_name], NULL::DECIMAL(19, 5) FROM stored_restaurants
    UNION ALL SELECT 'dds.dm_couriers', courier_key, '', [courier_name], NULL FROM stored_couriers
    UNION ALL SELECT 'dds.dm_users', user_key, '', [user_name, user_login], NULL FROM stored_users
    UNION ALL SELECT 'dds.dm_products', product_key, '', [restaurant_key, product_name, product_price::VARCHAR], NULL
        FROM stored_products
    UNION ALL SELECT 'dds.dm_orders', order_key, '', [order_status, user_key, restaurant_key, order_ts::VARCHAR], NULL
        FROM stored_orders
    UNION ALL SELECT 'dds.fct_product_sales', order_key, product_key, [], total_sum FROM stored_lines
    UNION ALL SELECT 'dds.fct_couriers_deliveries', delivery_key, '', [], delivery_sum FROM stored_deliveries
    UNION ALL SELECT 'cdm.dm_settlement_report', restaurant_key, settlement_date::VARCHAR, [], restaurant_reward_sum
        FROM stored_settlement
    UNION ALL SELECT 'cdm.dm_courier_ledger', courier_key, printf('%04d-%02d', settlement_year, settlement_month), [],
                     (greatest(share * total, minimum) + 0.95 * tips)::DECIMAL(14, 2) FROM stored_courier_months),
rebuilt(table_name, row_key, second_key, texts, amount) AS (
    SELECT 'dds.dm_restaurants', restaurant_key, '', [restaurant_name], NULL::DECIMAL(19, 5) FROM known_restaurants
    UNION ALL SELECT 'dds.dm_couriers', courier_key, '', [courier_name], NULL FROM known_couriers
    UNION ALL SELECT 'dds.dm_users', user_key, '', [user_name, user_login], NULL FROM known_users
    UNION ALL SELECT 'dds.dm_products', product_key, '', [restaurant_key, product_name, product_price::VARCHAR], NULL
        FROM known_entries QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY arrival, menu_position) = 1
    UNION ALL SELECT 'dds.dm_orders', order_key, '', [order_status, user_key, restaurant_key, order_ts::VARCHAR], NULL
        FROM known_orders
    UNION ALL SELECT 'dds.fct_product_sales', order_key, product_key, [], total_sum FROM sale_lines
    UNION ALL SELECT 'dds.fct_couriers_deliveries', delivery_key, '', [], delivery_sum FROM known_deliveries
    UNION ALL SELECT 'cdm.dm_settlement_report', restaurant_key, settlement_date::VARCHAR, [], restaurant_reward_sum
        FROM settlement
    UNION ALL SELECT 'cdm.dm_courier_ledger', courier_key, printf('%04d-%02d', settlement_year, settlement_month), [],
                     courier_reward_sum FROM ledger)
SELECT table_name, row_key, second_key,
       CASE WHEN rebuilt.texts IS NULL THEN 'only_stored' WHEN stored.texts IS NULL THEN 'only_rebuilt'
            ELSE 'differs' END AS drift,
       stored.amount AS stored_amount, rebuilt.amount AS rebuilt_amount
FROM stored FULL JOIN rebuilt USING (table_name, row_key, second_key)
WHERE stored.texts IS DISTINCT FROM rebuilt.texts OR stored.amount IS DISTINCT FROM rebuilt.amount
