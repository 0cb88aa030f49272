SELECT CASE grouping(nationality) WHEN 1 THEN 'all' ELSE 'nationality' END AS level,
    nationality, count(*) AS n_obs,
    CASE WHEN count(DISTINCT year) > 1 THEN regr_slope(days / 365.25::DOUBLE, year) END AS slope,
    CASE WHEN count(DISTINCT year) > 1
        THEN regr_intercept(days / 365.25::DOUBLE, year - 2000) END AS age_in_2000
FROM yearly_entrants
WHERE days >= 0
GROUP BY ROLLUP (nationality)
