-- Every dated occurrence of every slot entry, before class and change filters.
SELECT DISTINCT tt.set_id, tt.slot_id, tt.slot_entry, c.week_num, c.map_date AS occurrence_date,
       s.start_local, s.start_local + to_minutes(CAST(tt.duration AS BIGINT)) AS finish_local,
       tt.room_id, tt.module_id, tt.lecturer_id
FROM timetable tt
JOIN calendar c ON c.set_id = tt.set_id AND c.day_posn = tt.week_day
JOIN week_map w ON w.set_id = tt.set_id AND w.week_id = tt.week_id AND w.week_number = c.week_num
CROSS JOIN LATERAL (
    SELECT coalesce(c.map_date, TIMESTAMP '1900-01-01 00:00:00') + to_minutes(CAST(
        CASE WHEN tt.start_time IS NULL THEN 0
             WHEN regexp_full_match(trim(tt.start_time), '[0-9]{1,2}:[0-9]{2}')
                  AND try_cast(split_part(trim(tt.start_time), ':', 1) AS INTEGER) <= 23
                  AND try_cast(split_part(trim(tt.start_time), ':', 2) AS INTEGER) <= 59
             THEN try_cast(split_part(trim(tt.start_time), ':', 1) AS INTEGER) * 60
                  + try_cast(split_part(trim(tt.start_time), ':', 2) AS INTEGER)
        END AS BIGINT)) AS start_local
) s
