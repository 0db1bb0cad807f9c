SELECT source, file_name, column_name, count(*) FILTER (is_filled) AS filled, filled = 0 AS dropped
FROM (
    SELECT source, file_name, label AS column_name, number_value IS NOT NULL OR text_value IS NOT NULL AS is_filled
    FROM wide_cells
    UNION ALL SELECT source, file_name, 'entity', entity IS NOT NULL FROM wide_rows
    UNION ALL SELECT source, file_name, 'metric', metric IS NOT NULL FROM wide_rows
)
GROUP BY source, file_name, column_name
