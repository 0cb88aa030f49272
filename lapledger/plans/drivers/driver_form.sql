SELECT race_id, driver_id,
    row_number() OVER career - 1 AS prior_starts,
    count(*) FILTER (position = 1)
        OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_wins,
    avg(position) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form,
    (race_date - lag(race_date) OVER career)::INT AS rest_days
FROM dated_starts
WINDOW career AS (PARTITION BY driver_id ORDER BY race_date, race_id)
