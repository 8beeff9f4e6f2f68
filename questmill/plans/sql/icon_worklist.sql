-- uses: item_sheet
SELECT kind, icon_id, name_zhocn AS name, printf('icons/icon_%05d.png', icon_id) AS target_path
FROM item_sheet
WHERE icon_id IS NOT NULL
  AND NOT contains(name_zhocn, '[ERROR]') AND NOT contains(name_zhocn, 'DLC dummy')
  AND (kind = 'weapon' OR type_code IN (5, 16, 17, 18))
  AND target_path NOT IN (SELECT path FROM stage_files)
QUALIFY row_number() OVER (PARTITION BY kind, icon_id ORDER BY row_no, file_name) = 1
