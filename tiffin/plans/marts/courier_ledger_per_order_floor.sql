WITH earned AS (
    SELECT courier_key, settlement_year, settlement_month, sum(greatest(share * delivery_sum, minimum)) AS pay
    FROM known_deliveries JOIN courier_months USING (courier_key, settlement_year, settlement_month) GROUP BY ALL)
SELECT ledger.* REPLACE (pay::DECIMAL(14, 2) AS courier_order_sum,
                         (pay + 0.95 * courier_tips_sum)::DECIMAL(14, 2) AS courier_reward_sum)
FROM ledger JOIN earned USING (courier_key, settlement_year, settlement_month)
