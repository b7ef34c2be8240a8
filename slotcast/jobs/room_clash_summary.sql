-- uses: timetable_events
-- Per room and day with a clash: events, overlapping pairs and peak concurrency.
WITH ev AS (
    SELECT DISTINCT set_id, slot_id, start_time, finish_time, room_id, lecturer_ids FROM timetable_events
    WHERE start_time IS NOT NULL AND finish_time IS NOT NULL AND finish_time > start_time AND room_id IS NOT NULL
), e AS (SELECT *, row_number() OVER () AS id, CAST(start_time AS DATE) AS day FROM ev),
pairs AS (
    SELECT a.room_id, a.day, count(*) AS n_pairs FROM e a JOIN e b
      ON a.room_id = b.room_id AND a.day = b.day AND a.id < b.id
     AND a.start_time < b.finish_time AND b.start_time < a.finish_time
    GROUP BY a.room_id, a.day
),
conc AS (
    SELECT a.room_id, a.day, a.id, count(*) AS n_open FROM e a JOIN e b
      ON a.room_id = b.room_id AND a.day = b.day AND b.start_time <= a.start_time AND b.finish_time > a.start_time
    GROUP BY a.room_id, a.day, a.id
)
SELECT p.room_id, p.day, (SELECT count(*) FROM e WHERE e.room_id = p.room_id AND e.day = p.day) AS n_events,
       p.n_pairs, (SELECT max(n_open) FROM conc c WHERE c.room_id = p.room_id AND c.day = p.day) AS max_concurrent
FROM pairs p
