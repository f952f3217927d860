WITH quick_lines AS (
    FROM (FROM known_payments SEMI JOIN early_sound_payments USING (event_id))
    JOIN payment_lines USING (event_id) JOIN known_orders USING (order_key)
    QUALIFY row_number() OVER (PARTITION BY order_key, product_key ORDER BY event_id DESC, line_position DESC) = 1),
quick_days AS (
    SELECT sum(0.75 * total_sum - bonus_payment)::DECIMAL(19, 5) AS reward
    FROM quick_lines WHERE order_status = 'CLOSED' GROUP BY restaurant_key, order_date::DATE),
quick(table_name, row_count, payout_sum) AS (
    SELECT 'cdm.dm_settlement_report', count(*), coalesce(sum(reward), 0)::DECIMAL(19, 5) FROM quick_days
    UNION ALL SELECT 'cdm.dm_courier_ledger', count(*), coalesce(sum(courier_reward_sum), 0)::DECIMAL(19, 5)
        FROM ledger WHERE make_date(settlement_year, settlement_month, 1) < '2024-03-01'
    UNION ALL SELECT 'dds.fct_product_sales', count(*), NULL FROM quick_lines
    UNION ALL SELECT 'dds.fct_couriers_deliveries', count(*), NULL FROM known_deliveries WHERE order_ts < '2024-03-01')
SELECT 'between' AS stage, * FROM (FROM quick UNION ALL FROM table_counts ANTI JOIN quick USING (table_name))
UNION ALL
SELECT 'after', * FROM table_counts
