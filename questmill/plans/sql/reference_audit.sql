-- uses: align_messages
SELECT * FROM (
    SELECT row_no, 'parent_id' AS column_name, kind, parent_id AS value,
           (SELECT count(*) FROM entity_rows t
            WHERE t.id = e.parent_id AND t.kind = if(e.kind = 'area', 'tab', 'area')) AS matches
    FROM entity_rows e WHERE kind IN ('waypoint', 'sign', 'area')
    UNION ALL
    SELECT row_no, 'text_id', kind, text_id,
           (SELECT count(*) FROM align_messages m
            WHERE m.id = e.text_id AND tag = if(e.kind IN ('area', 'tab'), 'MenuText', 'PlaceName'))
    FROM entity_rows e WHERE kind IN ('waypoint', 'sign', 'area', 'tab')
    UNION ALL
    SELECT row_no, 'id', kind, id,
           (SELECT count(*) FROM align_messages m
            WHERE m.id = e.id AND tag = if(e.kind = 'weapon', 'WeaponName', 'GoodsName'))
    FROM entity_rows e WHERE kind IN ('weapon', 'goods')
    UNION ALL
    SELECT row_no, 'eventflag_id', kind, eventflag_id,
           (SELECT count(*) FROM flag_blocks
            WHERE e.eventflag_id >= 0 AND block = e.eventflag_id // 1000)
    FROM entity_rows e WHERE kind IN ('waypoint', 'boss')
)
WHERE value IS NOT NULL AND matches <> 1
