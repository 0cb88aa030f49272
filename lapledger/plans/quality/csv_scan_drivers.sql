SELECT file_id,
    nullif(fields[list_position(header, 'driverId')], '') AS driver_id,
    nullif(fields[list_position(header, 'code')], '') AS code,
    nullif(fields[list_position(header, 'forename')], '') AS forename,
    nullif(fields[list_position(header, 'surname')], '') AS surname,
    nullif(fields[list_position(header, 'dob')], '') AS dob
FROM delivered_records
WHERE dataset = 'drivers' AND header IS NOT NULL AND fields IS NOT NULL
