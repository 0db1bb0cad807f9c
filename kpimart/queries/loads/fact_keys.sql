SELECT row_number() OVER (ORDER BY period, service, entity) AS fact_id,
       dense_rank() OVER (ORDER BY period) AS period_id,
       dense_rank() OVER (ORDER BY service) AS service_id, dense_rank() OVER (ORDER BY entity) AS entity_id, value
FROM current_readings
