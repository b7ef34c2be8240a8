-- uses: timetable_events
-- Events and scheduled minutes per room, year and week.
SELECT room_id, set_id, CAST(date_trunc('week', start_time) AS DATE) AS week_start,
       count(*) AS n_events, CAST(sum(duration) AS BIGINT) AS scheduled_minutes
FROM (SELECT DISTINCT set_id, slot_id, start_time, duration, room_id FROM timetable_events
      WHERE room_id IS NOT NULL AND start_time IS NOT NULL AND duration > 0) e
GROUP BY room_id, set_id, week_start
