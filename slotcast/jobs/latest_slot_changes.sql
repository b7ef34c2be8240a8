-- The latest change per slot and change type, and its number of distinct changes.
SELECT r.set_id, r.num_data1 AS slot_id, r.change_data_type, r.change_key, r.changed_on, n.n_changes
FROM (
    SELECT *, row_number() OVER (PARTITION BY set_id, num_data1, change_data_type
                                 ORDER BY change_key DESC, changed_on DESC NULLS LAST) AS rn
    FROM changes
) r
JOIN (
    SELECT set_id, num_data1, change_data_type, count(DISTINCT change_key) AS n_changes
    FROM changes GROUP BY ALL
) n ON n.set_id = r.set_id AND n.num_data1 = r.num_data1 AND n.change_data_type IS NOT DISTINCT FROM r.change_data_type
WHERE r.rn = 1
