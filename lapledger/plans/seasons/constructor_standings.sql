WITH entries AS (
    SELECT * FROM typed_results JOIN season_races USING (race_id) WHERE constructor_id IS NOT NULL
),
totals AS (
    SELECT series_id, year, held.round_no, constructor_id,
        sum(CASE WHEN isfinite(points) THEN points::DECIMAL(30, 9) ELSE 0 END)::DOUBLE AS points,
        count(*) FILTER (position = 1) AS wins
    FROM (SELECT DISTINCT series_id, year, round_no FROM entries) held
    JOIN entries e USING (series_id, year)
    WHERE e.round_no <= held.round_no
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY series_id, year, round_no ORDER BY points DESC)::INT AS place
FROM totals
