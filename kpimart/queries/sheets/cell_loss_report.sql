SELECT file_name, count(*) AS cells,
       count(*) FILTER (fate = 1) AS other_metric,
       count(*) FILTER (fate = 2) AS blank,
       count(*) FILTER (fate = 3) AS bad_label,
       count(*) FILTER (fate = 4) AS no_entity,
       count(*) FILTER (fate = 5) AS not_a_number,
       count(*) FILTER (fate = 6) AS kept
FROM (
    SELECT file_name, list_position(
        [NOT is_target, raw_value IS NULL, period IS NULL, entity IS NULL, number IS NULL, true], true
    ) AS fate
    FROM cells
)
GROUP BY file_name
