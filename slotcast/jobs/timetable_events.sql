-- uses: slot_lists
-- Dated events: every teaching day of a slot's lead row, once per change type of the slot.
WITH teaching_days AS (
    SELECT DISTINCT w.set_id, w.week_id, c.day_posn AS week_day,
           coalesce(c.map_date, TIMESTAMP '1900-01-01') AS midnight, c.map_date
    FROM week_map w JOIN calendar c ON c.set_id = w.set_id AND c.week_num = w.week_number
), teaching_classes AS (
    SELECT DISTINCT set_id, class_id AS classif, name FROM classifications WHERE type = 'TT_SLOT'
), edits AS (
    SELECT DISTINCT set_id, num_data1 AS slot_id, change_data_type, change_key, changed_on FROM changes
), leads AS (
    SELECT DISTINCT *, trim(coalesce(start_time, '00:00')) AS clock FROM timetable WHERE slot_entry = 1
), newest AS (
    SELECT *
    FROM leads
    JOIN teaching_days USING (set_id, week_id, week_day)
    JOIN teaching_classes USING (set_id, classif)
    LEFT JOIN edits USING (set_id, slot_id)
    QUALIFY rank() OVER (
        PARTITION BY set_id, slot_id, slot_total, change_data_type, map_date, week_id, week_day, start_time,
                     finish_time, duration, room_id, module_id, lecturer_id, mod_grp_code, cls_grp_code
        ORDER BY change_key DESC NULLS LAST, changed_on DESC NULLS LAST) = 1
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(clock, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
                   THEN midnight + to_minutes(60 * split_part(clock, ':', 1)::INT + split_part(clock, ':', 2)::INT) END AS starts
    FROM newest
)
SELECT set_id, slot_id, slot_entry, starts AS start_time, duration, starts + to_minutes(duration) AS finish_time,
       room_id, classif AS class_id, name AS classification_name, mod_grp_code, module_ids, dept_id, lecturer_ids
FROM timed JOIN slot_lists USING (set_id, slot_id)
