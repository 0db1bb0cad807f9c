SELECT source, file_name, row_no, left(file_name, 3) AS service, entity, metric,
       nullif(jan_18, 'NaN') AS jan_18, fev_18, mar_18,
       nullif(abr_18, 'NaN') AS abr_18, nullif(mai_18, 'NaN') AS mai_18, nullif(jun_18, 'NaN') AS jun_18,
       jul_18, nullif(ago_18, 'NaN') AS ago_18, nullif(set_18, 'NaN') AS set_18,
       nullif(out_18, 'NaN') AS out_18, nov_18, nullif(dez_18, 'NaN') AS dez_18,
       jan_19, nullif(fev_19, 'NaN') AS fev_19, nullif(mar_19, 'NaN') AS mar_19,
       nullif(abr_19, 'NaN') AS abr_19, mai_19, jun_19,
       nullif(jul_19, 'NaN') AS jul_19, nullif(ago_19, 'NaN') AS ago_19, nullif(set_19, 'NaN') AS set_19,
       out_19, nullif(nov_19, 'NaN') AS nov_19, nullif(dez_19, 'NaN') AS dez_19
FROM wide_rows
SEMI JOIN (FROM wide_cells WHERE coalesce(entity, metric, text_value, number_value::VARCHAR) IS NOT NULL)
    USING (source, file_name, row_no)
