SELECT f.period, f.service, f.entity, f.value,
       max(past.value) FILTER (past.month_no = f.month_no - 12) AS year_ago,
       100 * (f.value::DOUBLE / nullif(year_ago, 0) - 1) AS change_pct,
       count(*) FILTER (past.month_no > f.month_no - 12) AS trailing_months,
       avg(past.value) FILTER (past.month_no > f.month_no - 12) AS trailing_mean
FROM valued_facts f
JOIN valued_facts past ON past.service = f.service AND past.entity = f.entity
    AND f.month_no - past.month_no BETWEEN 0 AND 12
GROUP BY f.period, f.service, f.entity, f.value
