SELECT '1.avg_pit_stops' AS report, count(*) AS n_rows FROM plain_means
UNION ALL
SELECT '2.df_winners_pit_stops', count(*) FROM results JOIN plain_means USING (driver_id)
UNION ALL
SELECT '3.df_add_driver_codes', count(*)
FROM results JOIN plain_means USING (driver_id) JOIN drivers USING (driver_id)
UNION ALL
SELECT '4.df_range_ages', count(race_id)
FROM age_bounds
JOIN typed_drivers o ON o.age_days = max_age_days
JOIN typed_drivers y ON y.age_days = min_age_days
UNION ALL
SELECT '5.most_fewest_wins', count(DISTINCT race_id) FROM named_standings
UNION ALL
SELECT '6.df_races_years', count(DISTINCT race_id)
FROM pit_stops JOIN drivers USING (driver_id) JOIN races USING (race_id)
WHERE driver_id IN (SELECT driver_id FROM results)
