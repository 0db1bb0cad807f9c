SELECT period, service, entity, value,
       lag(period) OVER sequence AS previous_period,
       lag(service) OVER sequence AS previous_service,
       lag(value) OVER sequence AS previous_value,
       (value - previous_value)::DOUBLE / nullif(previous_value, 0)::DOUBLE AS change
FROM facts
WINDOW sequence AS (PARTITION BY entity ORDER BY period, service)
