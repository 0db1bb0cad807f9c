SELECT received_at::DATE AS day, service, count(*) AS deliveries, count(DISTINCT reading_id) AS readings,
       count(DISTINCT reading_id) FILTER (NOT fits) AS unfit,
       count(DISTINCT reading_id) FILTER (received_at >= period + INTERVAL 2 MONTH) AS late
FROM judged_readings
GROUP BY ALL
