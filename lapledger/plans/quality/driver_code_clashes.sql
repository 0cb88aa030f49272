SELECT race_id, upper(replace(trim(code, ' '), 'ß', 'SS')) AS code, count(*) AS n_drivers,
    min(driver_id) AS first_driver_id, max(driver_id) AS last_driver_id
FROM starts JOIN drivers USING (driver_id)
WHERE trim(code, ' ') NOT IN ('', '\N')
GROUP BY ALL
HAVING count(*) >= 2
