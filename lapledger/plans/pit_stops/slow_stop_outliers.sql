WITH fences AS (
    SELECT race_id, 4 * quantile_cont(ms, 0.75) - 3 * quantile_cont(ms, 0.25) AS fence_ms
    FROM typed_stops
    GROUP BY race_id
)
SELECT race_id, driver_id, stop_no, ms / 1000 AS seconds, fence_ms / 1000 AS fence
FROM typed_stops JOIN fences USING (race_id)
WHERE ms > fence_ms
