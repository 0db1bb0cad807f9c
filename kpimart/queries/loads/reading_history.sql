SELECT period, service, entity, row_number() OVER arrival::INT AS version, value, reading_id,
       received_at AS valid_from, lead(received_at) OVER arrival AS valid_to
FROM (
    FROM fitting_readings
    QUALIFY value IS DISTINCT FROM
        lag(value) OVER (PARTITION BY period, service, entity ORDER BY received_at, reading_id)
)
WINDOW arrival AS (PARTITION BY period, service, entity ORDER BY received_at, reading_id)
