-- Each trimmed timetable lecturer id, its capture-service key and email, and existing account.
SELECT l.id AS lecturer_id, 'uni.example//' || l.id AS user_key, l.id || '@uni.example' AS email,
       count(u.user_id) AS n_matches, min(u.user_id) AS existing_user_id
FROM (SELECT DISTINCT regexp_replace(lecturer_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS id FROM timetable
      WHERE lecturer_id IS NOT NULL AND regexp_replace(lecturer_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') <> '') l
LEFT JOIN users u ON u.user_key = 'uni.example//' || l.id
GROUP BY l.id
