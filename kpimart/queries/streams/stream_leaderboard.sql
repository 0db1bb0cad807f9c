SELECT period, service, row_number() OVER (PARTITION BY period, service ORDER BY value DESC, entity)::INT AS place,
       entity, value
FROM current_readings
QUALIFY place <= 10
