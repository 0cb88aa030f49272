SELECT year, count(*) AS n_results,
    count(*) FILTER (category = 'finished') AS n_finished,
    count(*) FILTER (category = 'mechanical') AS n_mechanical,
    count(*) FILTER (category = 'accident') AS n_accident,
    count(*) FILTER (category = 'excluded') AS n_excluded,
    count(*) FILTER (category = 'withdrawn') AS n_withdrawn,
    n_results - n_finished - n_mechanical - n_accident - n_excluded - n_withdrawn AS n_other,
    n_finished / n_results AS finish_rate
FROM results JOIN races USING (race_id) LEFT JOIN finish_statuses USING (status_id)
GROUP BY year
