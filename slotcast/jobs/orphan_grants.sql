-- Grants pointing at a folder or user missing from the snapshots.
SELECT folder_id, user_id, role,
       NOT EXISTS (SELECT 1 FROM folders f WHERE f.folder_id = g.folder_id) AS missing_folder,
       NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = g.user_id) AS missing_user,
       count(*) AS n_copies
FROM grants g
GROUP BY folder_id, user_id, role
HAVING missing_folder OR missing_user
