-- uses: align_messages, resolved_bosses, entity_cells
WITH texts AS (
    SELECT * FROM align_messages
    QUALIFY row_number() OVER (PARTITION BY tag, id ORDER BY file_name) = 1
)
SELECT row_no, b.id, eventflag_id, map_cell, pos_x, pos_y, pos_z, map_text_id, npc_text_id,
       n.text_zhocn AS name_zhocn, n.text_jpnjp AS name_jpnjp,
       coalesce(n.text_engus, character_label) AS name_engus,
       p.text_zhocn AS mapname_zhocn, p.text_jpnjp AS mapname_jpnjp, p.text_engus AS mapname_engus
FROM resolved_bosses b
JOIN entity_cells USING (row_no)
LEFT JOIN texts n ON n.tag = 'NpcName' AND n.id = npc_text_id
LEFT JOIN texts p ON p.tag = 'PlaceName' AND p.id = map_text_id
