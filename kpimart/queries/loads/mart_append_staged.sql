WITH offered AS (SELECT DISTINCT * FROM staged_entities),
known AS (
    SELECT entity_id FROM mart_entity
    UNION ALL
    SELECT entity_id FROM offered o
    WHERE entity_id IS NOT NULL AND length(entity) <= 100
      AND (SELECT count(*) FROM (FROM offered UNION ALL FROM mart_entity) x
          WHERE x.entity_id = o.entity_id OR x.entity = o.entity) = 1
)
SELECT fact_id, period_id, service_id, entity_id, stored AS value,
       CASE WHEN fact_id IS NULL THEN 'null_id'
            WHEN count(*) OVER (PARTITION BY fact_id) > 1 OR fact_id IN (SELECT fact_id FROM mart_fact)
                THEN 'duplicate_id'
            WHEN period_id IS NOT NULL AND period_id NOT IN (SELECT period_id FROM mart_period)
              OR service_id IS NOT NULL AND service_id NOT IN (SELECT service_id FROM mart_service)
              OR entity_id IS NOT NULL AND entity_id NOT IN (FROM known) THEN 'orphan'
            WHEN NOT isnan(s.value) AND stored IS NULL THEN 'out_of_range'
            WHEN count(period_id || '|' || service_id || '|' || entity_id)
                 OVER (PARTITION BY period_id, service_id, entity_id) > 1
              OR EXISTS (FROM mart_fact m WHERE m.period_id = s.period_id AND m.service_id = s.service_id
                  AND m.entity_id = s.entity_id)
            THEN 'duplicate_key'
            ELSE 'appended' END AS status
FROM (SELECT DISTINCT *, TRY_CAST(value::VARCHAR AS DECIMAL(10, 4)) AS stored FROM staged_facts) s
