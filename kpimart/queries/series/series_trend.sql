SELECT service, entity, count(*) AS months, regr_slope(value, time) AS slope_per_year,
       avg(value) + slope_per_year * (max(time) - avg(time)) AS latest_fit,
       CASE WHEN min(value) < max(value) THEN corr(value, time) ** 2 END AS r_squared
FROM (SELECT *, year - 2000 + (month - 1) / 12 AS time FROM valued_facts)
GROUP BY service, entity
HAVING count(*) >= 2
