-- The 100 slots with the most distinct changes, ties at the boundary included.
SELECT set_id, slot_id, n_changes, rank, last_changed_on FROM (
    SELECT set_id, num_data1 AS slot_id, count(DISTINCT change_key) AS n_changes,
           CAST(rank() OVER (ORDER BY count(DISTINCT change_key) DESC) AS INTEGER) AS rank,
           max(changed_on) AS last_changed_on
    FROM changes c
    WHERE EXISTS (SELECT 1 FROM timetable t WHERE t.set_id = c.set_id AND t.slot_id = c.num_data1)
    GROUP BY set_id, num_data1
) r WHERE rank <= 100
