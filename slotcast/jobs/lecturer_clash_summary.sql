-- uses: timetable_events
-- Per lecturer and day with a clash: events, overlapping pairs and peak concurrency.
WITH ev AS (
    SELECT DISTINCT set_id, slot_id, start_time, finish_time, room_id, lecturer_ids FROM timetable_events
    WHERE start_time IS NOT NULL AND finish_time IS NOT NULL AND finish_time > start_time
), ids AS (SELECT *, row_number() OVER () AS eid FROM ev),
e AS (
    SELECT DISTINCT eid, start_time, finish_time, CAST(start_time AS DATE) AS day,
           regexp_replace(p.raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS lecturer_id
    FROM ids, unnest(string_split(lecturer_ids, ',')) AS p(raw)
),
l AS (SELECT * FROM e WHERE lecturer_id NOT IN ('', 'Lecturer TBC')),
pairs AS (
    SELECT a.lecturer_id, a.day, count(*) AS n_pairs FROM l a JOIN l b
      ON a.lecturer_id = b.lecturer_id AND a.day = b.day AND a.eid < b.eid
     AND a.start_time < b.finish_time AND b.start_time < a.finish_time
    GROUP BY a.lecturer_id, a.day
),
conc AS (
    SELECT a.lecturer_id, a.day, a.eid, count(*) AS n_open FROM l a JOIN l b
      ON a.lecturer_id = b.lecturer_id AND a.day = b.day AND b.start_time <= a.start_time AND b.finish_time > a.start_time
    GROUP BY a.lecturer_id, a.day, a.eid
)
SELECT p.lecturer_id, p.day, (SELECT count(*) FROM l WHERE l.lecturer_id = p.lecturer_id AND l.day = p.day) AS n_events,
       p.n_pairs, (SELECT max(n_open) FROM conc c WHERE c.lecturer_id = p.lecturer_id AND c.day = p.day) AS max_concurrent
FROM pairs p
