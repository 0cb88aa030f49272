SELECT race_id,
    f.driver_id AS first_driver_id, f.position AS first_position,
    l.driver_id AS last_driver_id, l.position AS last_position
FROM (SELECT * FROM starts QUALIFY position = min(position) OVER (PARTITION BY race_id)) f
JOIN (SELECT * FROM starts QUALIFY position = max(position) OVER (PARTITION BY race_id)) l
    USING (race_id)
