-- Rows and distinct rows of the five timetable tables.
SELECT 'timetable' AS table_name, (SELECT count(*) FROM timetable) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM timetable)) AS n_distinct_rows
UNION ALL SELECT 'calendar', (SELECT count(*) FROM calendar), (SELECT count(*) FROM (SELECT DISTINCT * FROM calendar))
UNION ALL SELECT 'week_map', (SELECT count(*) FROM week_map), (SELECT count(*) FROM (SELECT DISTINCT * FROM week_map))
UNION ALL SELECT 'classifications', (SELECT count(*) FROM classifications), (SELECT count(*) FROM (SELECT DISTINCT * FROM classifications))
UNION ALL SELECT 'changes', (SELECT count(*) FROM changes), (SELECT count(*) FROM (SELECT DISTINCT * FROM changes))
