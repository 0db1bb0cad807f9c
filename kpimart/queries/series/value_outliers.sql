WITH medians AS (
    SELECT service, entity, median((value * 10000)::BIGINT) AS middle FROM valued_facts
    GROUP BY ALL HAVING count(*) >= 12
),
distances AS (
    SELECT *, abs((value * 10000)::BIGINT - middle) AS distance FROM valued_facts JOIN medians USING (service, entity)
)
SELECT period, service, entity, value, middle / 10000 AS median, usual / 10000 AS mad
FROM distances
JOIN (SELECT service, entity, median(distance) AS usual FROM distances GROUP BY ALL) USING (service, entity)
WHERE distance > 5 * usual AND distance > 10000
