-- uses: decode_param_tables, kept_records, align_messages
WITH cells AS (
    SELECT 'param' AS source, param AS table_name, field_name AS column_name, int_value AS value
    FROM decode_param_tables
    UNION SELECT 'param', param, 'id', id FROM kept_records
    UNION SELECT 'message', tag, 'id', id FROM align_messages
    UNION
    SELECT 'entity', kind,
           unnest(['id', 'parent_id', 'text_id', 'eventflag_id', 'match_area_id', 'icon_id',
                   'type_code', 'is_dlc', 'area_no', 'grid_x', 'grid_z']),
           unnest([id, parent_id, text_id, eventflag_id, match_area_id, icon_id,
                   type_code, is_dlc, area_no, grid_x, grid_z])
    FROM entity_rows
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY source, table_name, column_name) AS size
    FROM cells WHERE value > 0
), pairs AS (
    SELECT c.source, c.table_name, c.column_name, t.source AS target_source,
           t.table_name AS target_name, c.size AS distinct_values, t.size AS target_ids,
           count(*) AS matched_values
    FROM sized c JOIN sized t USING (value)
    WHERE c.source <> 'message' AND t.column_name = 'id'
      AND (c.source, c.table_name, c.column_name) <> (t.source, t.table_name, t.column_name)
    GROUP BY ALL
)
SELECT *, matched_values / distinct_values AS containment,
       (row_number() OVER (
           PARTITION BY source, table_name, column_name
           ORDER BY matched_values DESC, target_ids, target_source, target_name))::INT AS rank
FROM pairs
