WITH years AS (
    SELECT year, service, entity, count(*) AS months, (sum(value) * 10000)::BIGINT AS total,
           count(*) FILTER (value = highest) AS months_first
    FROM (SELECT *, max(value) OVER (PARTITION BY period, service) AS highest FROM valued_facts)
    GROUP BY ALL
)
SELECT year, service, entity, months,
       (sign(total) * ((2 * abs(total) + months) // (2 * months)) * 0.0001)::DECIMAL(10, 4) AS mean_value,
       rank() OVER (PARTITION BY year, service ORDER BY mean_value DESC) AS rank, months_first
FROM years
