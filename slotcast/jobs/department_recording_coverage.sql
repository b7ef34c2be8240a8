-- uses: timetable_events, room_recorder_status
-- Share of each department's events held in rooms with exactly one recorder.
SELECT e.set_id, e.dept_id, count(*) AS n_events,
       CAST(count(*) FILTER (WHERE s.status = 'matched') AS BIGINT) AS n_recordable,
       count(*) FILTER (WHERE s.status = 'matched') / count(*) AS coverage
FROM (SELECT DISTINCT set_id, slot_id, start_time, room_id, dept_id FROM timetable_events) e
LEFT JOIN room_recorder_status s ON s.room_id = e.room_id
GROUP BY e.set_id, e.dept_id
