-- For each timetable room, the one recorder named after it (case and outer white space ignored).
SELECT r.room_id, count(c.recorder_id) AS n_recorders,
       CASE count(c.recorder_id) WHEN 1 THEN 'matched' WHEN 0 THEN 'no_recorder' ELSE 'ambiguous_recorder' END AS status,
       CASE WHEN count(c.recorder_id) = 1 THEN min(c.recorder_id) END AS recorder_id
FROM (SELECT DISTINCT room_id FROM timetable WHERE room_id IS NOT NULL) r
LEFT JOIN recorders c
  ON c.name IS NOT NULL
 AND lower(regexp_replace(c.name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) = lower(regexp_replace(r.room_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'))
GROUP BY r.room_id
