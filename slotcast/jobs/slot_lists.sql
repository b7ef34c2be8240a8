-- Per-slot lecturer and module list texts, written directly from their definition.
SELECT set_id, slot_id, is_multi,
       CASE WHEN is_multi THEN coalesce(substr(l_multi, 1, 200), 'Lecturer TBC')
            WHEN l_has_null THEN 'Lecturer TBC' ELSE l_min END AS lecturer_ids,
       CASE WHEN is_multi THEN coalesce(substr(m_multi, 1, 200), 'Module TBC')
            WHEN m_has_null THEN 'Module TBC' ELSE m_min END AS module_ids
FROM (
    SELECT set_id, slot_id,
           bool_or(coalesce(slot_total > 1, false)) AS is_multi,
           string_agg(rtrim(lecturer_id), ', ' ORDER BY rtrim(lecturer_id)) FILTER (WHERE slot_total > 1) AS l_multi,
           min(lecturer_id) AS l_min, count(*) > count(lecturer_id) AS l_has_null,
           string_agg(rtrim(module_id), ', ' ORDER BY rtrim(module_id)) FILTER (WHERE slot_total > 1) AS m_multi,
           min(module_id) AS m_min, count(*) > count(module_id) AS m_has_null
    FROM timetable
    GROUP BY set_id, slot_id
) s
