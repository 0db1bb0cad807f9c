SELECT file_name, row_no, col_no, period, service, entity, number AS value
FROM cells
WHERE is_target AND period IS NOT NULL AND entity IS NOT NULL AND number IS NOT NULL
