WITH candidates AS (
    SELECT service, entity, period,
           sum(value) OVER (history ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS earlier,
           sum(value) OVER (history ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING) AS later
    FROM valued_facts
    WINDOW history AS (PARTITION BY service, entity ORDER BY period)
    QUALIFY lag(value, 6) OVER history IS NOT NULL AND lead(value, 5) OVER history IS NOT NULL
)
SELECT service, entity, period, earlier::DOUBLE / 6 AS mean_before, later::DOUBLE / 6 AS mean_after,
       (later - earlier)::DOUBLE / 6 AS step
FROM candidates
QUALIFY row_number() OVER (PARTITION BY service, entity ORDER BY abs(later - earlier) DESC, period) = 1
    AND abs(later - earlier) >= 30
