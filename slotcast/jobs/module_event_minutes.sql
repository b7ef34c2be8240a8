-- uses: timetable_events
-- Events and scheduled minutes per module, year and class type.
SELECT module_id, set_id, classification_name, count(*) AS n_events, CAST(sum(duration) AS BIGINT) AS scheduled_minutes
FROM (
    SELECT DISTINCT e.set_id, e.slot_id, e.start_time, e.duration, e.classification_name, e.module_ids,
           regexp_replace(p.raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS module_id
    FROM (SELECT DISTINCT set_id, slot_id, start_time, duration, classification_name, module_ids
          FROM timetable_events WHERE duration > 0) e,
         unnest(string_split(e.module_ids, ',')) AS p(raw)
) x
WHERE module_id NOT IN ('', 'Module TBC')
GROUP BY module_id, set_id, classification_name
