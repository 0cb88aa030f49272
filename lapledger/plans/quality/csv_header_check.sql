WITH needed(dataset, names) AS (
    VALUES ('pit_stops', ['raceId', 'driverId', 'duration']),
        ('results', ['raceId', 'driverId', 'positionOrder']),
        ('drivers', ['driverId', 'code', 'forename', 'surname', 'dob']),
        ('races', ['raceId', 'year', 'name']),
        ('driver_standings', ['raceId', 'driverId', 'wins'])
),
checked AS (
    SELECT f.file_id, f.dataset,
        [name FOR name IN names IF NOT list_contains(coalesce(h.fields, []), name)] AS lacking,
        CASE WHEN names IS NULL THEN 'unknown_dataset'
            WHEN coalesce(body, '') IN ('', chr(65279)) THEN 'empty'
            WHEN len(lacking) > 0 THEN 'missing_columns'
            ELSE 'ok' END AS verdict
    FROM csv_files f
    LEFT JOIN needed USING (dataset)
    LEFT JOIN delivered_lines h ON h.file_id = f.file_id AND h.line_no = 1
)
SELECT file_id, dataset, verdict,
    CASE WHEN verdict = 'missing_columns' THEN array_to_string(lacking, ',') END AS missing,
    (SELECT count(*) FROM delivered_records r WHERE r.file_id = checked.file_id) AS n_lines
FROM checked
