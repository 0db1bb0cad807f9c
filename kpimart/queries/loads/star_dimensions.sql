SELECT dimension, member, row_number() OVER (PARTITION BY dimension ORDER BY member) AS member_id, year, month
FROM (
    SELECT 'period' AS dimension, period::VARCHAR AS member, year(period)::INT AS year, month(period)::INT AS month
    FROM fitting_readings
    UNION SELECT 'service', service, NULL, NULL FROM fitting_readings
    UNION SELECT 'entity', entity, NULL, NULL FROM fitting_readings
)
