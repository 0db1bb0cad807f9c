SELECT CASE grouping(service, year, month) WHEN 0 THEN 'service_month' WHEN 1 THEN 'service_year' WHEN 3 THEN 'service'
            WHEN 5 THEN 'year' ELSE 'total' END AS level,
       service, year, month, count(*) AS facts, count(DISTINCT entity) AS operators,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM valued_facts
GROUP BY GROUPING SETS ((service, year, month), (service, year), (service), (year), ())
HAVING count(*) > 0
