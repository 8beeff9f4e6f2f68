-- uses: decode_param_tables, kept_records
SELECT source, row_no, column_name, table_name, id
FROM (
    SELECT 'param' AS source, record_no AS row_no, field_name AS column_name, param AS table_name,
           id, coalesce(int_value::VARCHAR, text_value) AS value
    FROM decode_param_tables
    UNION ALL
    SELECT 'param', record_no, unnest(['id', 'row_name']), param, id,
           unnest([id::VARCHAR, row_name])
    FROM kept_records
    UNION ALL
    SELECT 'entity', row_no,
           unnest(['id', 'parent_id', 'text_id', 'eventflag_id', 'match_area_id', 'icon_id',
                   'type_code', 'is_dlc', 'area_no', 'grid_x', 'grid_z']),
           kind, id,
           unnest([id, parent_id, text_id, eventflag_id, match_area_id, icon_id,
                   type_code, is_dlc, area_no, grid_x, grid_z])::VARCHAR
    FROM entity_rows
)
WHERE value = '1000'
