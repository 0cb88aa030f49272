SELECT DISTINCT ON (race_id)
    standing_id AS top_standing_id, race_id, driver_id AS top_driver_id,
    forename AS top_forename, surname AS top_surname, wins AS top_wins
FROM named_standings
ORDER BY wins::VARCHAR DESC NULLS LAST, driver_id, standing_id
