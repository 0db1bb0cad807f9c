SELECT period, service, entity, value, year(period)::INT AS year, month(period)::INT AS month,
       row_number() OVER (ORDER BY period, service, entity) AS fact_id,
       dense_rank() OVER (ORDER BY period) AS period_id,
       dense_rank() OVER (ORDER BY service) AS service_id, dense_rank() OVER (ORDER BY entity) AS entity_id
FROM current_readings
UNION ALL BY NAME
FROM facts WHERE NOT EXISTS (FROM current_readings)
