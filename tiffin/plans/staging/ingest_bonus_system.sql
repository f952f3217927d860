SELECT 'rank' AS entity, id, name AS label, bonus_percent, min_payment_threshold
FROM bonus_ranks WHERE id > -1 AND bonus_percent >= 0 AND min_payment_threshold >= 0
UNION ALL
SELECT 'user', min(id), order_user_id, NULL, NULL FROM bonus_users WHERE order_user_id IS NOT NULL
    GROUP BY order_user_id
