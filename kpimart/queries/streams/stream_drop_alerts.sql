SELECT r.period, r.service, r.entity, before.value AS previous_value, r.value, before.value - r.value AS drop_points
FROM current_readings r
JOIN current_readings before ON before.service = r.service AND before.entity = r.entity
    AND before.period + INTERVAL 1 MONTH = r.period
WHERE drop_points >= 10
