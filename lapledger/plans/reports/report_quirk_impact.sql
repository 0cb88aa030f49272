SELECT 'clock_times_skipped' AS quirk, count(*) AS n_figures,
    count(*) FILTER ((plain IS NULL) <> (clock IS NULL) OR abs(plain - clock) > 0.0005) AS n_changed
FROM (
    SELECT avg(plain_seconds) AS plain, avg(ms) / 1000 AS clock
    FROM typed_stops
    GROUP BY race_id, driver_id
)
UNION ALL
SELECT 'codes_left_missing', count(*),
    count(*) FILTER (trim(code, ' ') = '' OR (code IS NULL AND regexp_matches(surname, '\pL')))
FROM typed_drivers
UNION ALL
SELECT 'wins_compared_as_text', count(*), count(*) FILTER (changed)
FROM (
    SELECT max(wins::VARCHAR)::INT <> max(wins)
        OR (count(wins) = count(*) AND min(wins::VARCHAR)::INT <> min(wins)) AS changed
    FROM named_standings
    WHERE race_id IS NOT NULL
    GROUP BY race_id
)
