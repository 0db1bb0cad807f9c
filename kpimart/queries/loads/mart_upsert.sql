-- New members are numbered after the stored ones, and new facts in the order of their members' ids.
SELECT period, service, entity, coalesce(r.value, f.value) AS value,
       CASE WHEN f.fact_id IS NULL THEN 'inserted'
            WHEN r.value IS NULL OR r.value = f.value THEN 'kept' ELSE 'updated' END AS action,
       f.fact_id AS old_fact_id,
       coalesce(f.fact_id, (SELECT greatest(max(fact_id), 0) FROM mart_fact) + row_number() OVER (
           PARTITION BY f.fact_id IS NULL ORDER BY p.period_id, period, s.service_id, service, e.entity_id, entity
       )) AS fact_id
FROM facts f FULL JOIN current_readings r USING (period, service, entity)
LEFT JOIN mart_period p USING (period) LEFT JOIN mart_service s USING (service) LEFT JOIN mart_entity e USING (entity)
