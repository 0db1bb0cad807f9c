SELECT period, service, entity, value, reading_id, received_at FROM current_readings
