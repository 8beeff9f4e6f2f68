-- uses: attach_row_names, entity_cells, align_messages
SELECT e.row_no, e.kind, e.id, n.row_name, e.match_area_id, e.parent_id AS area_id, e.map_cell,
       m.text_zhocn AS name, am.text_zhocn AS area_name, a.parent_id AS tab_id, t.is_dlc,
       tm.text_zhocn AS tab_name
FROM attach_row_names n
JOIN entity_cells e USING (row_no)
LEFT JOIN align_messages m ON m.tag = 'PlaceName' AND m.id = e.text_id
LEFT JOIN entity_rows a ON a.kind = 'area' AND a.id = e.parent_id
LEFT JOIN align_messages am ON am.tag = 'MenuText' AND am.id = a.text_id
LEFT JOIN entity_rows t ON t.kind = 'tab' AND t.id = a.parent_id
LEFT JOIN align_messages tm ON tm.tag = 'MenuText' AND tm.id = t.text_id
WHERE e.kind IN ('waypoint', 'sign')
