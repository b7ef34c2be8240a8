-- Edits per day and change type.
SELECT CAST(changed_on AS DATE) AS day, change_data_type,
       count(DISTINCT change_key) AS n_changes, count(DISTINCT (set_id, num_data1)) AS n_slots
FROM changes
GROUP BY 1, 2
