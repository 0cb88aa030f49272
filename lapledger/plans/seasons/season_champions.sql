WITH final_rows AS (
    SELECT * FROM typed_standings JOIN season_races USING (race_id)
    WHERE driver_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY series_id, year ORDER BY round_no DESC, race_id DESC) = 1
),
counted AS (
    SELECT DISTINCT ON (race_id, driver_id)
        * REPLACE (CASE WHEN isfinite(points) THEN points ELSE 0 END AS points)
    FROM final_rows
    ORDER BY loaded_at DESC, standing_id DESC
)
SELECT series_id, year, race_id, driver_id AS champion_id, points, wins,
    lead(driver_id) OVER merit AS runner_up_id, points - lead(points) OVER merit AS margin
FROM counted
WINDOW merit AS (PARTITION BY race_id ORDER BY points DESC, wins DESC NULLS LAST, driver_id)
QUALIFY row_number() OVER merit = 1
