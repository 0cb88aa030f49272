WITH bests AS (
    SELECT race_id, driver_id, min(ms) AS best_ms, first(part ORDER BY ms, part) AS best_session
    FROM (
        SELECT race_id, driver_id, unnest([q1, q2, q3]) AS clock, unnest(['q1', 'q2', 'q3']) AS part
        FROM qualifying
    )
    JOIN clock_times USING (clock)
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY ALL
)
SELECT bests.*, best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms, position
FROM bests LEFT JOIN starts USING (race_id, driver_id)
