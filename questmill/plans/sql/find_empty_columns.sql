-- uses: decode_param_tables, kept_records
SELECT param, column_name, count(*) AS records,
       count(*) FILTER (value IS NULL OR value = '') AS empty_cells,
       empty_cells = records AS droppable
FROM (
    SELECT param, field_name AS column_name,
           coalesce(int_value::VARCHAR, float_value::VARCHAR, text_value) AS value
    FROM decode_param_tables
    UNION ALL
    SELECT param, 'row_name', row_name FROM kept_records
)
GROUP BY param, column_name
