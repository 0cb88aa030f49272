SELECT DISTINCT ON (result_id) result_id, r.race_id, r.driver_id, standing_id, s.points, wins
FROM results r
LEFT JOIN races USING (race_id)
LEFT JOIN typed_standings s
    ON s.driver_id = r.driver_id AND epoch_us(s.loaded_at) < epoch_us(race_date::TIMESTAMP)
ORDER BY s.loaded_at DESC, standing_id DESC
