-- uses: waypoint_sheet, boss_sheet, item_sheet, flag_data_rows, item_data_rows, catalog_text_maps
WITH sheets AS (
    SELECT 'waypoint' AS kind FROM waypoint_sheet
    UNION ALL SELECT 'boss' FROM boss_sheet
    UNION ALL SELECT kind FROM item_sheet
), keys AS (
    SELECT kind, eventflag_id AS key FROM flag_data_rows
    UNION ALL SELECT kind, id FROM item_data_rows
)
SELECT kind,
       (SELECT count(*) FROM entity_rows t WHERE t.kind = k.kind) AS source_rows,
       (SELECT count(*) FROM sheets t WHERE t.kind = k.kind) AS sheet_rows,
       (SELECT count(*) FROM keys t WHERE t.kind = k.kind) AS data_rows,
       (SELECT count(*) FROM keys t WHERE t.kind = k.kind) AS declared_count,
       (SELECT count(DISTINCT key) FROM keys t WHERE t.kind = k.kind) AS distinct_keys,
       (SELECT count(*) FROM catalog_text_maps t WHERE t.kind = k.kind) AS text_entries
FROM (VALUES ('waypoint'), ('boss'), ('weapon'), ('goods')) k(kind)
