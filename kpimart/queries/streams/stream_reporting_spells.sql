WITH pauses AS (
    SELECT *, received_at
           > lag(received_at) OVER (PARTITION BY entity ORDER BY received_at, reading_id) + INTERVAL 60 DAY AS resumes
    FROM (SELECT DISTINCT reading_id, entity, received_at FROM readings WHERE entity IS NOT NULL)
)
SELECT entity, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS readings,
       max(received_at) + INTERVAL 60 DAY < (SELECT max(received_at) FROM readings) AS silent
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY entity ORDER BY received_at, reading_id) AS spell
    FROM pauses)
GROUP BY entity, spell
