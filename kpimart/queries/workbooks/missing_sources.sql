WITH names AS (SELECT path, regexp_extract(path, '[^/]*$') AS name FROM workbooks),
batches AS (SELECT regexp_extract(name, '^(?:SMP|STFC|SCM)201[3-9]_([0-9]+)\.ods$', 1) AS batch FROM names
    UNION SELECT ''),
expected AS (
    SELECT service_code || year || if(batch = '', '', '_' || batch) || '.ods' AS file_name, service_code,
           year::INT AS year, batch
    FROM (SELECT *, unnest(range(2013, 2020)) AS year
        FROM (SELECT batch, unnest(['SMP', 'STFC', 'SCM']) AS service_code FROM batches))
)
SELECT *, file_name IN (SELECT name FROM names) AS elsewhere
FROM expected
WHERE 'landing/' || file_name NOT IN (SELECT path FROM names)
