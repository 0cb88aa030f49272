WITH entrants AS (
    SELECT race_id, driver_id, forename, surname, born,
        trunc((midseason - born) / 365.25::DOUBLE)::INT AS age
    FROM results JOIN typed_drivers USING (driver_id) JOIN typed_races USING (race_id)
    WHERE born IS NOT NULL
)
SELECT race_id,
    o.age AS max_age,
    o.driver_id AS oldest_driver_id, o.forename AS oldest_forename, o.surname AS oldest_surname,
    y.age AS min_age,
    y.driver_id AS youngest_driver_id, y.forename AS youngest_forename,
    y.surname AS youngest_surname
FROM (SELECT DISTINCT ON (race_id) * FROM entrants ORDER BY born, driver_id) o
JOIN (SELECT DISTINCT ON (race_id) * FROM entrants ORDER BY born DESC, driver_id) y USING (race_id)
