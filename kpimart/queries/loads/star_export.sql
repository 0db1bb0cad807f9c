SELECT fact_id, period, year, month, service, entity, value FROM facts
