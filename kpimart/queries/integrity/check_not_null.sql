WITH all_entities AS (FROM mart_entity UNION ALL BY NAME FROM staged_entities),
all_facts AS (FROM mart_fact UNION ALL BY NAME FROM staged_facts)
SELECT 'fact' AS table_name, 'fact_id' AS column_name, count(*) AS total_rows, count(*) - count(fact_id) AS null_rows
FROM all_facts
UNION ALL SELECT 'period', 'period_id', count(*), count(*) - count(period_id) FROM mart_period
UNION ALL SELECT 'period', 'period', count(*), count(*) - count(period) FROM mart_period
UNION ALL SELECT 'period', 'year', count(*), count(*) - count(year) FROM mart_period
UNION ALL SELECT 'period', 'month', count(*), count(*) - count(month) FROM mart_period
UNION ALL SELECT 'service', 'service_id', count(*), count(*) - count(service_id) FROM mart_service
UNION ALL SELECT 'service', 'service', count(*), count(*) - count(service) FROM mart_service
UNION ALL SELECT 'entity', 'entity_id', count(*), count(*) - count(entity_id) FROM all_entities
UNION ALL SELECT 'entity', 'entity', count(*), count(*) - count(entity) FROM all_entities
