-- uses: upcoming_events
-- The folder of any level whose name key starts with the search key: shortest, then smallest key, then id.
SELECT search_text, folder_id, folder_name FROM (
    SELECT s.search_text, f.folder_id, f.name AS folder_name,
           row_number() OVER (PARTITION BY s.search_text ORDER BY length(f.k), f.k, f.folder_id) AS rk
    FROM (SELECT DISTINCT lecturer_ids AS search_text,
                 lower(regexp_replace(lecturer_ids, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS k
          FROM upcoming_events) s
    JOIN (SELECT folder_id, name, lower(regexp_replace(name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS k FROM folders) f
      ON starts_with(f.k, s.k)
) x WHERE rk = 1
