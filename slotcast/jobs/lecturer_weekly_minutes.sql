-- uses: timetable_events
-- Events and teaching minutes per lecturer, year and week (weeks start on Monday).
SELECT lecturer_id, set_id, CAST(date_trunc('week', start_time) AS DATE) AS week_start,
       count(*) AS n_events, CAST(sum(duration) AS BIGINT) AS teaching_minutes
FROM (
    SELECT DISTINCT e.set_id, e.slot_id, e.start_time, e.duration, e.lecturer_ids,
           regexp_replace(p.raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS lecturer_id
    FROM (SELECT DISTINCT set_id, slot_id, start_time, duration, lecturer_ids FROM timetable_events
          WHERE start_time IS NOT NULL AND duration > 0) e,
         unnest(string_split(e.lecturer_ids, ',')) AS p(raw)
) x
WHERE lecturer_id NOT IN ('', 'Lecturer TBC')
GROUP BY lecturer_id, set_id, week_start
