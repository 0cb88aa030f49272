SELECT DISTINCT ON (race_id) *
FROM named_standings
ORDER BY wins::VARCHAR DESC NULLS LAST, driver_id, standing_id
