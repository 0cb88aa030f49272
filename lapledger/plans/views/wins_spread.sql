SELECT race_id, max(wins) AS max_wins, min(wins) AS min_wins, max(wins) - min(wins) AS wins_range
FROM typed_standings
GROUP BY race_id
