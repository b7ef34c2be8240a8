-- Sessions with a missing recorder, an unknown folder or unusable times.
SELECT * FROM (
    SELECT session_id,
           recorder_id IS NULL OR NOT EXISTS (SELECT 1 FROM recorders r WHERE r.recorder_id = s.recorder_id) AS no_recorder,
           folder_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM folders f WHERE f.folder_id = s.folder_id) AS unknown_folder,
           start_utc IS NULL OR end_utc IS NULL OR end_utc <= start_utc AS bad_times
    FROM sessions s
) x WHERE no_recorder OR unknown_folder OR bad_times
