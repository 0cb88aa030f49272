SELECT standing_id, race_id, driver_id, wins,
    row_number() OVER (
        PARTITION BY race_id ORDER BY wins::VARCHAR DESC NULLS LAST, driver_id, standing_id
    )::INT AS top_no,
    row_number() OVER (
        PARTITION BY race_id ORDER BY wins::VARCHAR NULLS FIRST, driver_id, standing_id
    )::INT AS worst_no
FROM named_standings
