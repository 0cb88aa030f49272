WITH RECURSIVE lines(constructor_id, origin_id, depth) AS (
    SELECT constructor_id, constructor_id, 0
    FROM constructors
    WHERE predecessor_id IS NULL OR predecessor_id NOT IN (SELECT constructor_id FROM constructors)
    UNION ALL
    SELECT c.constructor_id, origin_id, depth + 1
    FROM lines JOIN constructors c ON c.predecessor_id = lines.constructor_id
),
totals AS (
    SELECT origin_id, count(*) FILTER (position = 1) AS line_wins
    FROM lines LEFT JOIN typed_results USING (constructor_id)
    GROUP BY origin_id
)
SELECT constructor_id, origin_id, depth, line_wins
FROM constructors LEFT JOIN lines USING (constructor_id) LEFT JOIN totals USING (origin_id)
