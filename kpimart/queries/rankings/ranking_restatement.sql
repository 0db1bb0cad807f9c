WITH early AS (
    SELECT period, service, entity, value AS early_value FROM fitting_readings
    WHERE received_at < period + INTERVAL 2 MONTH
    QUALIFY row_number() OVER (PARTITION BY period, service, entity ORDER BY received_at DESC, reading_id DESC) = 1
)
SELECT period, service, entity, early_value, value AS final_value,
       CASE WHEN early_value IS NOT NULL
           THEN rank() OVER (PARTITION BY period, service ORDER BY early_value DESC NULLS LAST) END AS early_rank,
       rank() OVER (PARTITION BY period, service ORDER BY value DESC) AS final_rank
FROM current_readings LEFT JOIN early USING (period, service, entity)
