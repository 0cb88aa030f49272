WITH classified AS (
    SELECT file_id, line_no,
        fields[list_position(header, 'raceId')] AS race,
        fields[list_position(header, 'driverId')] AS driver,
        fields[list_position(header, 'duration')] AS duration,
        CASE
            WHEN list_sort([name FOR name IN header IF name IN ('raceId', 'driverId', 'duration')])
                IS DISTINCT FROM ['driverId', 'duration', 'raceId'] THEN 'bad_header'
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) <> len(header) THEN 'bad_field_count'
            WHEN NOT regexp_full_match(race, '[0-9]{1,18}')
                OR NOT regexp_full_match(driver, '[0-9]{1,18}') THEN 'bad_id'
            ELSE 'ok'
        END AS verdict
    FROM delivered_records
    WHERE dataset = 'pit_stops'
)
SELECT file_id, line_no::INT AS line_no, verdict,
    CASE WHEN verdict = 'ok' THEN race::BIGINT END AS race_id,
    CASE WHEN verdict = 'ok' THEN driver::BIGINT END AS driver_id,
    CASE WHEN verdict = 'ok' THEN nullif(nullif(duration, ''), '\N') END AS duration
FROM classified
