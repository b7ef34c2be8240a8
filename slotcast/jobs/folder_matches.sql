-- uses: upcoming_events
-- For each upcoming lecturer list, the top-level folder named after the whole list.
SELECT l.lecturer_ids, count(f.folder_id) AS n_folders,
       CASE count(f.folder_id) WHEN 1 THEN 'found' WHEN 0 THEN 'missing' ELSE 'ambiguous_folder' END AS status,
       CASE WHEN count(f.folder_id) = 1 THEN min(f.folder_id) END AS folder_id
FROM (SELECT DISTINCT lecturer_ids FROM upcoming_events) l
LEFT JOIN folders f
  ON f.parent_folder_id IS NULL
 AND lower(regexp_replace(f.name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) = lower(regexp_replace(l.lecturer_ids, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'))
GROUP BY l.lecturer_ids
