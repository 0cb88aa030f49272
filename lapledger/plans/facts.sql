-- The terms that the jobs' statements share. Every statement is read with these in front.
WITH typed_drivers AS (
    SELECT
        driver_id,
        nullif(nullif(code, ''), '\N') AS code,
        nullif(nullif(forename, ''), '\N') AS forename,
        nullif(nullif(surname, ''), '\N') AS surname,
        nationality,
        CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dob >= '0001'
            THEN try_cast(dob AS DATE) END AS born,
        (DATE '2022-03-01' - born)::INT AS age_days
    FROM drivers
),
typed_races AS (
    SELECT * REPLACE (nullif(nullif(name, ''), '\N') AS name),
        CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, 7, 1) END AS midseason
    FROM races
),
typed_results AS (
    SELECT *, CASE WHEN regexp_full_match(position_order, '[0-9]{1,9}')
        THEN position_order::INT END AS position
    FROM results
),
typed_standings AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(wins, '[0-9]{1,9}') THEN wins::INT END AS wins)
    FROM driver_standings
),
clock_times AS (
    SELECT clock, (
        coalesce(try_cast(string_split(trim(clock, ' '), ':')[-2] AS INT), 0) * 60000::BIGINT
        + try_cast(string_split(trim(clock, ' '), ':')[-1] AS DECIMAL(7, 3)) * 1000
    )::BIGINT AS ms
    FROM (
        SELECT duration FROM pit_stops
        UNION SELECT lap_time FROM lap_times
        UNION SELECT unnest([q1, q2, q3]) FROM qualifying
    ) AS texts(clock)
    WHERE regexp_full_match(trim(clock, ' '), '([0-9]{1,3}:)?[0-9]{1,4}([.][0-9]{1,3})?')
),
typed_stops AS (
    SELECT pit_stops.*, ms,
        CASE WHEN regexp_full_match(trim(duration, ' '), '[+-]?[0-9]+([.][0-9]+)?')
            THEN trim(duration, ' ')::DOUBLE END AS plain_seconds
    FROM pit_stops LEFT JOIN clock_times ON duration = clock
),
plain_means AS (
    SELECT driver_id, race_id, avg(plain_seconds) AS avg_duration FROM typed_stops GROUP BY ALL
),
clock_means AS (
    SELECT driver_id, race_id, count(*) AS n_rows, count(ms) AS n_readable,
        sum(ms)::DOUBLE / count(ms) / 1000 AS avg_duration
    FROM typed_stops
    GROUP BY ALL
),
starts AS (
    SELECT race_id, driver_id, min(position) AS position, min(constructor_id) AS constructor_id,
        max(laps) AS distance
    FROM typed_results
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY ALL
),
dated_starts AS (
    SELECT starts.*, race_date FROM starts JOIN races USING (race_id) WHERE race_date IS NOT NULL
),
season_races AS (
    SELECT race_id, series_id, year, round_no
    FROM races
    WHERE series_id IS NOT NULL AND year IS NOT NULL AND round_no IS NOT NULL
),
yearly_entrants AS (
    SELECT DISTINCT year, driver_id, nationality, midseason - born AS days
    FROM results JOIN typed_races USING (race_id) JOIN typed_drivers USING (driver_id)
    WHERE midseason IS NOT NULL AND born IS NOT NULL
),
named_standings AS (
    SELECT standing_id, race_id, driver_id, forename, surname, wins
    FROM typed_standings JOIN typed_drivers USING (driver_id)
),
age_bounds AS (
    SELECT race_id, max(age_days) AS max_age_days, min(age_days) AS min_age_days
    FROM results JOIN typed_drivers USING (driver_id)
    GROUP BY ALL
),
stops AS (
    SELECT DISTINCT race_id, driver_id, lap
    FROM pit_stops
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL
),
laps AS (
    SELECT race_id, driver_id, lap, min(ms) AS ms, min(track_position) AS place
    FROM lap_times LEFT JOIN clock_times ON lap_time = clock
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL
    GROUP BY ALL
),
teammates AS (
    SELECT DISTINCT a.driver_id, b.driver_id AS teammate_id
    FROM results a JOIN results b USING (race_id, constructor_id)
    WHERE a.driver_id <> b.driver_id
),
delivered_lines AS (
    SELECT file_id, dataset, line_no, line,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM (
        SELECT file_id, dataset, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT *, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
            FROM csv_files
        )
    )
),
delivered_records AS (
    SELECT l.*, h.fields AS header
    FROM delivered_lines l JOIN delivered_lines h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.line_no > 1 AND l.line <> ''
)
