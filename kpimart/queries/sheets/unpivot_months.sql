SELECT source, file_name, row_no, label, entity, metric, number_value, text_value FROM wide_cells
