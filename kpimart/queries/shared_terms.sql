-- The terms that the expected-result statements share. Those that a statement does not use cost nothing.
WITH facts AS (
    SELECT * FROM mart_fact
    JOIN mart_period USING (period_id) JOIN mart_service USING (service_id) JOIN mart_entity USING (entity_id)
),
valued_facts AS (
    SELECT *, year * 12 + month - 1 AS month_no FROM facts WHERE value IS NOT NULL
),
-- Going through text rounds a double from its shortest decimal form.
judged_readings AS (
    SELECT *, TRY_CAST(value::VARCHAR AS DECIMAL(10, 4)) AS stored,
           coalesce(length(entity) <= 100 AND length(service) <= 50 AND stored IS NOT NULL, false) AS fits
    FROM readings
),
fitting_readings AS (
    SELECT DISTINCT reading_id, period, service, entity, stored AS value, received_at FROM judged_readings WHERE fits
),
current_readings AS (
    SELECT * FROM fitting_readings
    QUALIFY row_number() OVER (PARTITION BY period, service, entity ORDER BY received_at DESC, reading_id DESC) = 1
),
outer_spaces AS (
    SELECT '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$' AS pattern
),
labels AS (
    SELECT label_type, label, normalised,
           CASE WHEN label_type IN ('date', 'text') AND regexp_full_match(normalised, '[0-9]{4}-[0-9]{1,2}')
               AND normalised >= '0001'
                THEN TRY_CAST(normalised || '-01' AS DATE) END AS period
    FROM (
        SELECT *,
               list_position(
                   ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'], head
               ) AS month_number,
               CASE WHEN label_type = 'date' THEN left(label, 7)
                    WHEN label_type = 'text' AND len(parts) = 2 AND month_number IS NOT NULL
                    THEN '20' || tail || '-' || lpad(month_number::VARCHAR, 2, '0')
                    ELSE label END AS normalised
        FROM (
            SELECT *, regexp_replace(parts[1], (FROM outer_spaces), '', 'g') AS head,
                   regexp_replace(parts[2], (FROM outer_spaces), '', 'g') AS tail
            FROM (SELECT DISTINCT label_type, label, string_split(replace(lower(label), '.', ''), '/') AS parts
                FROM sheet_cells)
        )
    )
),
metrics AS (
    SELECT metric AS spelling, regexp_replace(metric, (FROM outer_spaces), '', 'g') AS stripped
    FROM (SELECT metric FROM sheet_cells UNION SELECT metric FROM wide_2018 UNION SELECT metric FROM wide_2019)
),
cells AS (
    SELECT c.* EXCLUDE (metric), spelling, stripped AS metric, left(file_name, 3) AS service, normalised, period,
           coalesce(stripped = 'Taxa de Respondidas em 5 dias Úteis', false) AS is_target,
           CASE WHEN regexp_full_match(raw_value, '[\t-\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t-\r ]*')
                 AND isfinite(TRY_CAST(raw_value AS DOUBLE)) THEN TRY_CAST(raw_value AS DOUBLE) END AS number,
           TRY_CAST(number::VARCHAR AS DECIMAL(10, 4)) AS stored
    FROM (SELECT DISTINCT * FROM sheet_cells) c
    JOIN labels l ON c.label_type IS NOT DISTINCT FROM l.label_type AND c.label IS NOT DISTINCT FROM l.label
    LEFT JOIN metrics ON c.metric = spelling
),
figures AS (
    SELECT period, service, entity, metric, is_target, number AS value FROM cells
    WHERE period IS NOT NULL AND number IS NOT NULL AND entity IS NOT NULL AND metric IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY period, service, entity, metric ORDER BY file_name DESC, row_no DESC, col_no DESC
    ) = 1
),
wide_rows AS (
    SELECT 'wide_2018' AS source, * FROM wide_2018 UNION ALL BY NAME SELECT 'wide_2019' AS source, * FROM wide_2019
),
wide_cells AS (
    SELECT source, file_name, row_no, label, entity, metric,
           CASE WHEN cell.kind = 'DOUBLE' THEN nullif(TRY_CAST(cell.held AS DOUBLE), 'NaN'::DOUBLE) END AS number_value,
           CASE WHEN cell.kind = 'VARCHAR' THEN cell.held END AS text_value
    FROM (
        UNPIVOT (
            SELECT source, file_name, row_no, entity, metric,
                   {'kind': typeof(COLUMNS('^(..._1[89])$')), 'held': COLUMNS('^(..._1[89])$')::VARCHAR} AS '\1'
            FROM wide_rows
        ) ON COLUMNS('^..._1[89]$') INTO NAME label VALUE cell
    )
    WHERE right(label, 2) = right(source, 2) OR label = 'dez_18'
)
