SELECT fresh.* REPLACE (coalesce(stored.restaurant_name, fresh.restaurant_name) AS restaurant_name),
       CASE WHEN stored.orders_count IS NULL THEN 'inserted'
            WHEN fresh.orders_count = stored.orders_count AND fresh.orders_total_sum = stored.orders_total_sum
                AND fresh.orders_bonus_payment_sum = stored.orders_bonus_payment_sum
                AND fresh.orders_bonus_granted_sum = stored.orders_bonus_granted_sum THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM settlement AS fresh LEFT JOIN early_settlement AS stored USING (restaurant_key, settlement_date)
UNION ALL
SELECT *, 'stale' FROM early_settlement ANTI JOIN settlement USING (restaurant_key, settlement_date)
