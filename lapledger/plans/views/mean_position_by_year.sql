SELECT driver_id, year, avg(position) AS mean_position
FROM typed_results JOIN races USING (race_id)
GROUP BY ALL
