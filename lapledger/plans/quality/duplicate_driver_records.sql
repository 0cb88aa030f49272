-- DuckDB's levenshtein counts bytes, so each pair is first rewritten in a one-byte alphabet.
WITH people AS (
    SELECT driver_id, born,
        regexp_extract_all(lower(trim(d.forename, ' ') || ' ' || trim(d.surname, ' ')), '(?s).')
            AS letters
    FROM drivers d JOIN typed_drivers USING (driver_id)
    WHERE trim(d.forename, ' ') NOT IN ('', '\N') AND trim(d.surname, ' ') NOT IN ('', '\N')
)
SELECT a.driver_id AS driver_id_a, b.driver_id AS driver_id_b,
    levenshtein(
        array_to_string([chr(list_position(a.letters || b.letters, x)) FOR x IN a.letters], ''),
        array_to_string([chr(list_position(a.letters || b.letters, x)) FOR x IN b.letters], '')
    )::INT AS distance
FROM people a JOIN people b ON a.born = b.born AND a.driver_id < b.driver_id
WHERE distance <= 2
