-- Timetable slots edited after 2026-03-01 00:00:00.
SELECT set_id, num_data1 AS slot_id, max(changed_on) AS last_changed_on, count(DISTINCT change_key) AS n_changes
FROM changes c
WHERE changed_on > TIMESTAMP '2026-03-01 00:00:00'
  AND EXISTS (SELECT 1 FROM timetable t WHERE t.set_id = c.set_id AND t.slot_id = c.num_data1)
GROUP BY set_id, num_data1
