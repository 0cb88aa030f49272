WITH changes AS (
    SELECT DISTINCT result_id, position_order, points, issued_at, amendment_id, lower(kind) AS kind
    FROM result_amendments
    WHERE lower(kind) IN ('upsert', 'delete')
    UNION ALL
    SELECT result_id, position_order, points, NULL, NULL, 'upsert' FROM results
),
periods AS (
    SELECT *, lead(issued_at) OVER history AS valid_to, row_number() OVER history AS event_no
    FROM changes
    WINDOW history AS (PARTITION BY result_id ORDER BY issued_at NULLS FIRST, amendment_id)
)
SELECT result_id, row_number() OVER (PARTITION BY result_id ORDER BY event_no)::INT AS version,
    position_order, points, issued_at AS valid_from, valid_to
FROM periods
WHERE kind = 'upsert'
