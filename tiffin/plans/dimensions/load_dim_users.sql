-- Without the surrogate id, whose values are open.
SELECT user_key, user_name, user_login, load_run
FROM (SELECT *, 1 AS load_run FROM early_known_users UNION ALL SELECT *, 2 FROM known_users)
QUALIFY load_run = min(load_run) OVER (PARTITION BY user_key)
