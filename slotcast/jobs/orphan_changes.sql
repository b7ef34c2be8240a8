-- Changes whose slot exists nowhere in the timetable.
SELECT DISTINCT c.change_key, c.set_id, c.num_data1 AS slot_id,
       EXISTS (SELECT 1 FROM timetable t WHERE t.slot_id = c.num_data1) AS slot_in_other_set
FROM changes c
WHERE NOT EXISTS (SELECT 1 FROM timetable t WHERE t.set_id = c.set_id AND t.slot_id = c.num_data1)
