SELECT strftime(period, '%Y-%m') AS month, service, entity, value,
       rank() OVER (PARTITION BY period, service ORDER BY value DESC NULLS FIRST) AS rank
FROM facts
ORDER BY period, service, rank
