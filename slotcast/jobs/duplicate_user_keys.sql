-- User keys shared by several accounts up to case and outer white space.
SELECT key_norm, count(*) AS n_users, count(DISTINCT user_key) AS n_exact_keys, list_sort(list(user_id)) AS user_ids
FROM (SELECT lower(regexp_replace(user_key, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS key_norm, user_key, user_id FROM users) u
GROUP BY key_norm HAVING count(*) >= 2
