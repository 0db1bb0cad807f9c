SELECT raw_value, count(*) AS cells, number AS number_value, stored AS stored_value,
       CASE WHEN number IS NULL THEN 'not_a_number' WHEN stored IS NULL THEN 'out_of_range' ELSE 'ok' END AS status
FROM cells
WHERE raw_value IS NOT NULL
GROUP BY raw_value, number, stored
