-- Pairs of existing sessions on one recorder whose times overlap.
WITH s AS (
    SELECT DISTINCT ON (session_id) session_id, recorder_id, start_utc, end_utc FROM sessions
    WHERE recorder_id IS NOT NULL AND start_utc IS NOT NULL AND end_utc IS NOT NULL AND end_utc > start_utc
)
SELECT a.recorder_id, a.session_id AS session_a, b.session_id AS session_b,
       epoch_us(least(a.end_utc, b.end_utc) - greatest(a.start_utc, b.start_utc)) / 60000000.0 AS overlap_minutes
FROM s a JOIN s b ON a.recorder_id = b.recorder_id AND a.session_id < b.session_id
 AND a.start_utc < b.end_utc AND b.start_utc < a.end_utc
