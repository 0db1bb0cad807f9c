WITH months AS (
    SELECT service, period, count(*) AS n, avg(value) AS mean,
           lag(period) OVER (PARTITION BY service ORDER BY period) AS earlier
    FROM valued_facts GROUP BY service, period
),
stayers AS (
    SELECT m.service, m.period, count(*) AS n, avg(later.value) - avg(before.value) AS shift
    FROM months m
    JOIN valued_facts later ON later.service = m.service AND later.period = m.period
    JOIN valued_facts before ON before.service = m.service AND before.period = m.earlier
        AND before.entity = later.entity
    GROUP BY ALL
)
SELECT m.service, m.period, coalesce(s.n, 0) AS stayed, m.n - stayed AS entered, before.n - stayed AS exited,
       m.mean - before.mean AS mean_shift, s.shift AS stayer_shift, mean_shift - stayer_shift AS mix_shift
FROM months m
JOIN months before ON before.service = m.service AND before.period = m.earlier
LEFT JOIN stayers s ON s.service = m.service AND s.period = m.period
