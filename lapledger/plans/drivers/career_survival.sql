WITH careers AS (
    SELECT (floor(min(year) / 10) * 10)::INT AS debut_decade,
        max(year) - min(year) + 1 AS career_years,
        max(year) = max(max(year)) OVER () AS is_open
    FROM results JOIN races USING (race_id)
    WHERE driver_id IS NOT NULL AND year IS NOT NULL
    GROUP BY driver_id
),
lengths AS (
    SELECT debut_decade, career_years, (
        SELECT count(*) FROM careers o
        WHERE o.debut_decade = c.debut_decade AND o.career_years >= c.career_years
    ) AS n_at_risk,
        count(*) FILTER (NOT is_open) AS n_ended, count(*) FILTER (is_open) AS n_open
    FROM careers c
    GROUP BY debut_decade, career_years
)
SELECT *, product(1 - n_ended / n_at_risk)
    OVER (PARTITION BY debut_decade ORDER BY career_years) AS survival
FROM lengths
