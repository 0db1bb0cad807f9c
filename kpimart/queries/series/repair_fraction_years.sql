WITH years AS (
    SELECT service, entity, year, max(abs(value)) <= 1.5 AS is_small, avg(value) AS mean FROM valued_facts GROUP BY ALL
),
levels AS (
    SELECT service, entity, avg(value) AS usual FROM valued_facts JOIN years USING (service, entity, year)
    WHERE NOT is_small GROUP BY ALL
)
SELECT period, service, entity, if(repaired, 100 * value, value)::DECIMAL(10, 4) AS value, repaired
FROM (
    SELECT *, (is_small AND abs(100 * mean - usual) < abs(mean - usual)) IS TRUE AS repaired
    FROM valued_facts JOIN years USING (service, entity, year) LEFT JOIN levels USING (service, entity)
)
