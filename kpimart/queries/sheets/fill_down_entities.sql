SELECT source, file_name, row_no, metric, above AS entity, typed IS NULL AND above IS NOT NULL AS recovered
FROM (
    SELECT source, file_name, row_no, metric, entity AS typed,
           last_value(entity IGNORE NULLS) OVER (PARTITION BY source, file_name, section ORDER BY row_no) AS above
    FROM (SELECT *, count(*) FILTER (metric IS NULL) OVER (PARTITION BY source, file_name ORDER BY row_no) AS section
        FROM wide_rows)
    WHERE metric IS NOT NULL
)
