WITH raw_lines AS (SELECT *, unnest(range(copies)) FROM payment_lines),
checked AS (
    SELECT 'menu.price' AS rule, list(product_price) AS found FROM all_entries
    UNION ALL SELECT 'line.quantity', list(quantity) FROM raw_lines
    UNION ALL SELECT 'line.price', list(price) FROM raw_lines
    UNION ALL SELECT 'line.product_cost', list(total_sum) FROM raw_lines
    UNION ALL SELECT 'line.bonus_payment', list(bonus_payment) FROM raw_lines
    UNION ALL SELECT 'line.bonus_grant', list(bonus_grant) FROM raw_lines
    UNION ALL SELECT 'delivery.sum', list(delivery_sum) FROM delivery_rows
    UNION ALL SELECT 'rank.bonus_percent', list(bonus_percent) FROM bonus_ranks
    UNION ALL SELECT 'rank.min_payment_threshold', list(min_payment_threshold) FROM bonus_ranks
    UNION ALL SELECT 'order.year', list(year(order_date)::INTEGER) FROM order_docs)
SELECT rule, count(value) AS values_checked,
       count(*) FILTER (CASE rule WHEN 'order.year' THEN value NOT BETWEEN 2020 AND 2499
           ELSE value < 0 END) AS violations,
       min(value)::DECIMAL(19, 5) AS min_value, max(value)::DECIMAL(19, 5) AS max_value
FROM (SELECT rule, unnest(coalesce(found, [NULL])) AS value FROM checked) GROUP BY rule
