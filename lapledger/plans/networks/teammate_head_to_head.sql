SELECT a.driver_id AS driver_id_a, b.driver_id AS driver_id_b, count(*) AS n_races,
    count(*) FILTER (a.position < b.position) AS a_ahead,
    count(*) FILTER (b.position < a.position) AS b_ahead
FROM starts a JOIN starts b USING (race_id, constructor_id)
WHERE a.driver_id < b.driver_id AND a.position IS NOT NULL AND b.position IS NOT NULL
GROUP BY ALL
