-- uses: align_messages, convert_icons
SELECT row_no, file_name, kind, e.id, e.icon_id, type_code, dlc, text_zhocn AS name_zhocn,
       text_jpnjp AS name_jpnjp, text_engus AS name_engus, i.path AS icon_path
FROM entity_rows e
LEFT JOIN (SELECT *, if(tag = 'WeaponName', 'weapon', 'goods') AS names_kind FROM align_messages
           WHERE tag IN ('WeaponName', 'GoodsName')) m ON m.id = e.id AND names_kind = kind
LEFT JOIN convert_icons i ON i.icon_id = e.icon_id
WHERE kind IN ('weapon', 'goods')
