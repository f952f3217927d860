WITH spending AS (
    SELECT order_user_id AS user_key, count(DISTINCT id) AS accounts,
           coalesce(sum(total_sum - bonus_payment), 0)::DECIMAL(19, 5) AS paid_sum
    FROM bonus_users LEFT JOIN closed_lines ON bonus_user_id = id WHERE order_user_id IS NOT NULL
        GROUP BY order_user_id)
SELECT user_key, accounts, paid_sum, id AS rank_id, name AS rank_name, bonus_percent
FROM spending LEFT JOIN bonus_ranks ON min_payment_threshold <= paid_sum
QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY min_payment_threshold DESC, id) = 1
