SELECT reading_id, period_id, service_id, entity_id,
       period_id IS NOT NULL AND service_id IS NOT NULL AND entity_id IS NOT NULL AS resolved
FROM readings
LEFT JOIN mart_period USING (period)
LEFT JOIN mart_service USING (service)
LEFT JOIN mart_entity USING (entity)
