SELECT DISTINCT ON (race_id) *
FROM named_standings
ORDER BY wins::VARCHAR NULLS FIRST, driver_id, standing_id
