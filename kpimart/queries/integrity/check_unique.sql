WITH all_entities AS (FROM mart_entity UNION ALL BY NAME FROM staged_entities),
all_facts AS (FROM mart_fact UNION ALL BY NAME FROM staged_facts)
SELECT rule, key_value, count(*) AS row_count
FROM (
    SELECT 'period.period_id' AS rule, period_id::VARCHAR AS key_value FROM mart_period
    UNION ALL SELECT 'period.period', period::VARCHAR FROM mart_period
    UNION ALL SELECT 'service.service_id', service_id::VARCHAR FROM mart_service
    UNION ALL SELECT 'service.service', service FROM mart_service
    UNION ALL SELECT 'entity.entity_id', entity_id::VARCHAR FROM all_entities
    UNION ALL SELECT 'entity.entity', entity FROM all_entities
    UNION ALL SELECT 'fact.fact_id', fact_id::VARCHAR FROM all_facts
    UNION ALL SELECT 'fact.grain', period_id || '|' || service_id || '|' || entity_id FROM all_facts
)
WHERE key_value IS NOT NULL
GROUP BY rule, key_value
HAVING count(*) > 1
