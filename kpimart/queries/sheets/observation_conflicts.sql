SELECT period, service, entity, count(*) AS cells, count(DISTINCT file_name) AS files,
       count(DISTINCT stored) AS distinct_values,
       min(stored) AS min_value, max(stored) AS max_value
FROM cells
WHERE is_target AND period IS NOT NULL AND stored IS NOT NULL AND length(entity) <= 100
GROUP BY period, service, entity
HAVING count(*) > 1
