-- uses: timetable_events
-- Feed events (set, slot, entry, start) present more than once.
SELECT set_id, slot_id, slot_entry, start_time, count(*) AS n_rows,
       count(DISTINCT (set_id, slot_id, slot_entry, start_time, duration, finish_time, room_id, class_id,
                       classification_name, mod_grp_code, module_ids, dept_id, lecturer_ids)) AS n_distinct
FROM timetable_events
GROUP BY set_id, slot_id, slot_entry, start_time
HAVING count(*) > 1
