WITH market AS (
    SELECT period, 100 * (avg(value) / nullif(lag(avg(value)) OVER (ORDER BY period), 0) - 1) AS pct,
           count(own) AS changes
    FROM (SELECT *, value / nullif(lag(value) OVER (PARTITION BY entity ORDER BY period, service), 0) AS own FROM facts)
    GROUP BY period
)
SELECT strftime(period, '%Y-%m') AS month, service, entity, value,
       rank() OVER (PARTITION BY period, service ORDER BY value DESC NULLS FIRST) AS rank,
       CASE WHEN changes > 0 THEN pct END AS market_change_pct
FROM facts JOIN market USING (period)
