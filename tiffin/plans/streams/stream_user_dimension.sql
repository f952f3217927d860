-- Without the surrogate id, whose values are open.
SELECT user_key, seq AS source_seq, user_name, user_login FROM user_versions WHERE fault IS NULL
QUALIFY seq = min(seq) OVER (PARTITION BY user_key)
