WITH deciding AS (
    SELECT DISTINCT ON (result_id) *
    FROM result_amendments
    WHERE lower(kind) IN ('upsert', 'delete')
    ORDER BY issued_at DESC, amendment_id DESC
)
SELECT result_id, race_id, driver_id, position_order, points, false AS amended
FROM results ANTI JOIN deciding USING (result_id)
UNION ALL
SELECT result_id, race_id, driver_id, position_order, points, true
FROM deciding
WHERE lower(kind) = 'upsert'
