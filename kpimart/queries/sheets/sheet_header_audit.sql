WITH files AS (
    SELECT DISTINCT file_name, service,
           nullif(regexp_extract(file_name, '^([A-Za-z]+)[0-9]{4}', 1), '') AS service_code,
           TRY_CAST(regexp_extract(file_name, '^[A-Za-z]+([0-9]{4})', 1) AS INT) AS file_year
    FROM cells
),
filled AS (
    SELECT *, count(*) OVER (PARTITION BY file_name, period) AS namesakes
    FROM (SELECT DISTINCT file_name, col_no, label_type, label, period FROM cells WHERE raw_value IS NOT NULL)
)
SELECT file_name, service, service_code, file_year, count(col_no) AS filled_columns,
       count(col_no) - count(period) AS bad_labels,
       count(DISTINCT period) FILTER (namesakes > 1) AS repeated_months,
       CASE WHEN file_year IS NOT NULL
           THEN count(DISTINCT period) FILTER (year(period) <> file_year) END AS foreign_months,
       CASE WHEN file_year IS NOT NULL
           THEN 12 - count(DISTINCT period) FILTER (year(period) = file_year) END AS missing_months
FROM files LEFT JOIN filled USING (file_name)
GROUP BY file_name, service, service_code, file_year
