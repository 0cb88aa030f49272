SELECT standing_id, race_id, driver_id, wins AS stated_wins, (
    SELECT count(DISTINCT r.race_id)
    FROM typed_results r JOIN season_races won USING (race_id)
    WHERE r.driver_id = s.driver_id AND r.position = 1 AND won.series_id = here.series_id
        AND won.year = here.year AND won.round_no <= here.round_no
)::INT AS counted_wins
FROM typed_standings s JOIN season_races here USING (race_id)
WHERE driver_id IS NOT NULL AND stated_wins IS DISTINCT FROM counted_wins
