SELECT reading_id, 'entity_length' AS rule, length(entity)::INT AS characters FROM readings WHERE length(entity) > 100
UNION SELECT reading_id, 'service_length', length(service)::INT FROM readings WHERE length(service) > 50
UNION SELECT reading_id, 'value_range', NULL FROM judged_readings WHERE NOT isnan(value) AND stored IS NULL
