-- Per recorder and UTC day: sessions touching the day, union and overlap minutes.
WITH s AS (
    SELECT DISTINCT ON (session_id) session_id, recorder_id, start_utc, end_utc FROM sessions
    WHERE recorder_id IS NOT NULL AND start_utc IS NOT NULL AND end_utc IS NOT NULL AND end_utc > start_utc
), pieces AS (
    SELECT s.session_id, s.recorder_id, CAST(d.day AS DATE) AS day,
           greatest(s.start_utc, CAST(d.day AS TIMESTAMP)) AS ps,
           least(s.end_utc, CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY) AS pe
    FROM s, LATERAL (SELECT unnest(generate_series(CAST(CAST(s.start_utc AS DATE) AS TIMESTAMP),
                                                   CAST(CAST(s.end_utc - INTERVAL 1 MICROSECOND AS DATE) AS TIMESTAMP),
                                                   INTERVAL 1 DAY)) AS day) d
), ordered AS (
    SELECT *, max(pe) OVER (PARTITION BY recorder_id, day ORDER BY ps, pe, session_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM pieces
), grp AS (
    SELECT *, sum(CASE WHEN prev_end IS NULL OR ps > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY recorder_id, day ORDER BY ps, pe, session_id ROWS UNBOUNDED PRECEDING) AS g
    FROM ordered
), islands AS (
    SELECT recorder_id, day, g, min(ps) AS lo, max(pe) AS hi FROM grp GROUP BY recorder_id, day, g
), union_len AS (
    SELECT recorder_id, day, sum(epoch_us(hi - lo)) / 60000000.0 AS booked_minutes FROM islands GROUP BY recorder_id, day
)
SELECT p.recorder_id, p.day, count(*) AS n_sessions, u.booked_minutes,
       sum(epoch_us(p.pe - p.ps)) / 60000000.0 - u.booked_minutes AS overlap_minutes
FROM pieces p JOIN union_len u ON u.recorder_id = p.recorder_id AND u.day = p.day
GROUP BY p.recorder_id, p.day, u.booked_minutes
