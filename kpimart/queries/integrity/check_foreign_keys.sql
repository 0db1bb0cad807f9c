WITH all_entities AS (FROM mart_entity UNION ALL BY NAME FROM staged_entities),
all_facts AS (FROM mart_fact UNION ALL BY NAME FROM staged_facts)
SELECT column_name, missing_id, count(*) AS fact_rows, min(fact_id) AS first_fact_id
FROM (
    SELECT 'period_id' AS column_name, period_id AS missing_id, fact_id
    FROM all_facts ANTI JOIN mart_period USING (period_id)
    UNION ALL SELECT 'service_id', service_id, fact_id FROM all_facts ANTI JOIN mart_service USING (service_id)
    UNION ALL SELECT 'entity_id', entity_id, fact_id FROM all_facts ANTI JOIN all_entities USING (entity_id)
)
WHERE missing_id IS NOT NULL
GROUP BY column_name, missing_id
