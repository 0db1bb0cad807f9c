SELECT metric, count(DISTINCT spelling) AS spellings, count(*) AS cells, count(DISTINCT file_name) AS files, is_target,
       NOT is_target AND trim(regexp_replace(upper(strip_accents(metric)), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'))
           = 'TAXA DE RESPONDIDAS EM 5 DIAS UTEIS' AS near_target
FROM cells
WHERE metric IS NOT NULL
GROUP BY metric, is_target
