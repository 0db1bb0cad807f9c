SELECT period, service, entity, 100 * own AS change_pct, 100 * market AS market_change_pct,
       100 * (own - market) AS gap_points
FROM (
    SELECT *, value::DOUBLE / nullif(lag(value) OVER (PARTITION BY entity ORDER BY period, service), 0) - 1 AS own
    FROM facts
)
JOIN (
    SELECT period, avg(value) / nullif(lag(avg(value)) OVER (ORDER BY period), 0) - 1 AS market FROM facts
    GROUP BY period
) USING (period)
WHERE own + market IS NOT NULL
