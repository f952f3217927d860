SELECT restaurant_key, settlement_date,
       CASE WHEN paid.orders_count IS NULL THEN 'added' WHEN fresh.orders_count IS NULL THEN 'removed'
           ELSE 'changed' END
           AS change_type,
       paid.orders_count AS old_orders, fresh.orders_count AS new_orders,
       paid.restaurant_reward_sum AS old_reward, fresh.restaurant_reward_sum AS new_reward,
       (coalesce(new_reward, 0) - coalesce(old_reward, 0))::DECIMAL(19, 5) AS reward_delta
FROM early_settlement AS paid FULL JOIN settlement AS fresh USING (restaurant_key, settlement_date)
WHERE settlement_date < '2024-03-01'
  AND (old_orders IS DISTINCT FROM new_orders OR old_reward IS DISTINCT FROM new_reward)
