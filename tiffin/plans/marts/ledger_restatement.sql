SELECT courier_key, settlement_year, settlement_month, paid.orders_count AS old_orders,
    fresh.orders_count AS new_orders,
       paid.rate_avg AS old_rate, fresh.rate_avg AS new_rate,
       paid.courier_reward_sum AS old_reward, fresh.courier_reward_sum AS new_reward,
       (coalesce(new_reward, 0) - coalesce(old_reward, 0))::DECIMAL(14, 2) AS adjustment
FROM early_ledger AS paid FULL JOIN ledger AS fresh USING (courier_key, settlement_year, settlement_month)
WHERE (settlement_year, settlement_month) < (2024, 3)
  AND (old_orders, old_rate, old_reward) IS DISTINCT FROM (new_orders, new_rate, new_reward)
