WITH below AS (
    SELECT *, avg(value) OVER market - value AS shortfall FROM valued_facts
    WINDOW market AS (PARTITION BY period, service)
    QUALIFY value * count(*) OVER market < sum(value) OVER market
)
SELECT service, entity, min(period) AS first_period, max(period) AS last_period, count(*) AS months,
       avg(shortfall) AS mean_shortfall
FROM (SELECT *, month_no - row_number() OVER (PARTITION BY service, entity ORDER BY period) AS streak FROM below)
GROUP BY service, entity, streak
HAVING count(*) >= 3
