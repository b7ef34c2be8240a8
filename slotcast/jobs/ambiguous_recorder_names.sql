-- Recorder name keys held by two or more named recorders.
SELECT name_key, count(*) AS n_recorders, list_sort(list(recorder_id)) AS recorder_ids, list_sort(list(name)) AS names
FROM (SELECT lower(regexp_replace(name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS name_key, recorder_id, name
      FROM recorders WHERE name IS NOT NULL) k
GROUP BY name_key
HAVING count(*) >= 2
