SELECT race_id,
    t.driver_id AS top_driver_id, t.forename AS top_forename, t.surname AS top_surname,
    t.wins AS top_wins,
    w.driver_id AS worst_driver_id, w.forename AS worst_forename, w.surname AS worst_surname,
    w.wins AS fewest_wins
FROM (
    SELECT DISTINCT ON (race_id) * FROM named_standings
    ORDER BY wins::VARCHAR DESC NULLS LAST, driver_id
) t
JOIN (
    SELECT DISTINCT ON (race_id) * FROM named_standings
    ORDER BY wins::VARCHAR NULLS FIRST, driver_id
) w USING (race_id)
