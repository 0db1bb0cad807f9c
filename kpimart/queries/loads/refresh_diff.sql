SELECT period, service, entity,
       CASE WHEN fact_id IS NULL THEN 'added' WHEN reading_id IS NULL THEN 'removed' ELSE 'changed' END AS action,
       f.value AS old_value, r.value AS new_value, r.value - f.value AS delta
FROM facts f FULL JOIN current_readings r USING (period, service, entity)
WHERE (f.value = r.value) IS NOT TRUE
