-- uses: upcoming_events
-- One row per lecturer position of each upcoming event's list.
SELECT set_id, slot_id, start_utc, lecturer_ids, CAST(pos - 1 AS INTEGER) AS position, raw_id,
       regexp_replace(raw_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS lecturer_id
FROM (
    SELECT set_id, slot_id, start_utc, lecturer_ids,
           unnest(string_split(lecturer_ids, ',')) AS raw_id,
           generate_subscripts(string_split(lecturer_ids, ','), 1) AS pos
    FROM (SELECT DISTINCT set_id, slot_id, start_utc, lecturer_ids FROM upcoming_events) e
) x
WHERE regexp_replace(raw_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') NOT IN ('', 'Lecturer TBC')
