WITH names AS (
    SELECT entity_id, entity,
           trim(regexp_replace(upper(strip_accents(entity)), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS folded,
           (SELECT count(*) FROM mart_fact WHERE mart_fact.entity_id = mart_entity.entity_id) AS facts
    FROM mart_entity
)
SELECT *, first_value(entity) OVER (PARTITION BY folded ORDER BY facts DESC, entity_id) AS preferred
FROM names
QUALIFY count(*) OVER (PARTITION BY folded) > 1
