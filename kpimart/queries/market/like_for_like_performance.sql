SELECT service, strftime(period, '%Y-%m') AS month, 100 * market AS market_change_pct,
       max(100 * (own - market)) FILTER (entity = 'ALGAR') AS algar,
       max(100 * (own - market)) FILTER (entity = 'CLARO') AS claro,
       max(100 * (own - market)) FILTER (entity = 'VIVO') AS vivo,
       max(100 * (own - market)) FILTER (entity = 'OI') AS oi,
       max(100 * (own - market)) FILTER (entity = 'SKY') AS sky,
       max(100 * (own - market)) FILTER (entity = 'TIM') AS tim,
       max(100 * (own - market)) FILTER (entity = 'NEXTEL') AS nextel,
       max(100 * (own - market)) FILTER (entity = 'SERCOMTEL') AS sercomtel
FROM (
    SELECT *,
           value::DOUBLE / nullif(lag(value) OVER (PARTITION BY service, entity ORDER BY period, service), 0) - 1 AS own
    FROM facts
)
JOIN (
    SELECT service, period,
           avg(value) / nullif(lag(avg(value)) OVER (PARTITION BY service ORDER BY period), 0) - 1 AS market
    FROM facts GROUP BY service, period
) USING (service, period)
WHERE own + market IS NOT NULL
GROUP BY service, period, market
ORDER BY service, period
