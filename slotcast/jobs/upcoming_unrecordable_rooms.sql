-- uses: upcoming_events, room_recorder_status
-- Rooms with classes in the window that have no recorder or several.
SELECT e.room_id, s.status, count(*) AS n_events
FROM upcoming_events e JOIN room_recorder_status s ON s.room_id = e.room_id
WHERE s.status IN ('no_recorder', 'ambiguous_recorder')
GROUP BY e.room_id, s.status
