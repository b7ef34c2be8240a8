-- Changes whose edit time is earlier than that of a change to the same slot logged before them.
SELECT change_key, set_id, slot_id, changed_on, max_prior_changed_on,
       epoch_us(max_prior_changed_on - changed_on) / 60000000.0 AS lateness_minutes
FROM (
    SELECT change_key, set_id, num_data1 AS slot_id, changed_on,
           max(changed_on) OVER (PARTITION BY set_id, num_data1 ORDER BY change_key
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_changed_on
    FROM (SELECT DISTINCT * FROM changes WHERE changed_on IS NOT NULL) d
) x
WHERE max_prior_changed_on > changed_on
