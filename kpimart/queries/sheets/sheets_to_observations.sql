SELECT make_date(2000 + right(label, 2)::INT,
                 (strpos('janfevmarabrmaijunjulagosetoutnovdez', left(label, 3)) + 2) // 3, 1) AS period,
       left(file_name, 3) AS service, entity, coalesce(number_value, TRY_CAST(text_value AS DOUBLE)) AS value
FROM wide_cells JOIN metrics ON metric = spelling
WHERE stripped = 'Taxa de Respondidas em 5 dias Úteis' AND entity IS NOT NULL AND isfinite(value)
  AND (text_value IS NULL
       OR regexp_full_match(text_value, '[\t-\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t-\r ]*'))
