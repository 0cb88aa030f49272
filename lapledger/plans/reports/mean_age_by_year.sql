SELECT year, count(*) AS n_drivers, avg(days) / 365.25 AS avg_age FROM yearly_entrants GROUP BY year
