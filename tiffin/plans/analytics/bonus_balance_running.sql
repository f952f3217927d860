SELECT *, (sum(granted - spent) OVER (PARTITION BY bonus_user_id ORDER BY activity_date))::DECIMAL(19, 5) AS balance
FROM (SELECT bonus_user_id, order_date::DATE AS activity_date, sum(bonus_grant)::DECIMAL(19, 5) AS granted,
             sum(bonus_payment)::DECIMAL(19, 5) AS spent
      FROM closed_lines GROUP BY ALL)
