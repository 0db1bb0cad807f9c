WITH slice AS (FROM current_readings WHERE service = 'SCM' AND year(period) = 2019)
SELECT period, service, entity, value, true AS reloaded FROM slice
UNION ALL
SELECT period, service, entity, value, false FROM facts
WHERE NOT (service = 'SCM' AND year = 2019 AND EXISTS (FROM slice))
