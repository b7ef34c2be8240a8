-- uses: timetable_events
-- Classes starting from 2025-02-04 08:00 UTC to 24 hours later, times moved from
-- Europe/London wall clock to UTC (the earlier, summer offset in the autumn repeated hour).
SELECT DISTINCT set_id, slot_id, slot_entry, start_utc, duration, finish_utc, room_id, class_id,
       classification_name, mod_grp_code, module_ids, dept_id, lecturer_ids
FROM (
    SELECT f.*,
           CASE WHEN timezone('Europe/London', timezone('UTC', timezone('UTC', timezone('Europe/London', f.start_time)) - INTERVAL 1 HOUR)) = f.start_time
                THEN timezone('UTC', timezone('Europe/London', f.start_time)) - INTERVAL 1 HOUR
                ELSE timezone('UTC', timezone('Europe/London', f.start_time)) END AS start_utc,
           CASE WHEN timezone('Europe/London', timezone('UTC', timezone('UTC', timezone('Europe/London', f.finish_time)) - INTERVAL 1 HOUR)) = f.finish_time
                THEN timezone('UTC', timezone('Europe/London', f.finish_time)) - INTERVAL 1 HOUR
                ELSE timezone('UTC', timezone('Europe/London', f.finish_time)) END AS finish_utc
    FROM timetable_events f
) e
WHERE start_utc BETWEEN TIMESTAMP '2025-02-04 08:00:00' AND TIMESTAMP '2025-02-05 08:00:00'
