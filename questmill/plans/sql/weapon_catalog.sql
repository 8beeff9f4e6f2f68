-- uses: item_entries
SELECT id, icon_id, type_code, icon_path, name_zhocn, name_jpnjp, name_engus, copies
FROM item_entries
WHERE kind = 'weapon'
