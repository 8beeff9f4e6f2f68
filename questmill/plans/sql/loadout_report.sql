-- uses: latest_slots, item_entries
WITH held AS (
    SELECT account_id, slot, holder, unnest(range(len(items)))::INT AS position,
           unnest(items) AS item
    FROM (
        SELECT *, unnest(['lefthand', 'righthand', 'arrows', 'bolts', 'spells']) AS holder,
               unnest([detail.lefthand, detail.righthand, detail.arrows, detail.bolts,
                       detail.spells])
                   AS items
        FROM latest_slots
        WHERE is_shown
    )
), split AS (
    SELECT *, if(holder = 'spells', 'goods', 'weapon') AS kind,
           if(holder = 'spells', NULL, item % 100)::INT AS upgrade_level,
           item - coalesce(upgrade_level, 0) AS id,
           holder <> 'spells' AND id IN (110000, 4294967200) AS is_empty
    FROM held
    WHERE item IS NOT NULL AND (holder <> 'spells' OR item <> 4294967295)
)
SELECT account_id, holder, position, slot, id AS item_id, upgrade_level,
       if(holder = 'spells', type_name, type_code::VARCHAR) AS item_type,
       if(is_empty, NULL, icon_id) AS icon_id,
       if(is_empty, '', coalesce(name_zhocn, name_engus, id::VARCHAR)) AS name, is_empty
FROM split LEFT JOIN item_entries USING (kind, id)
