-- uses: split_boss_labels, match_names
-- The labelled boss rows with the message ids of both labels.
SELECT b.*, p.text_id AS map_text_id, c.text_id AS npc_text_id
FROM split_boss_labels b
LEFT JOIN match_names p ON p.kind = 'place' AND p.label = b.place_label
LEFT JOIN match_names c ON c.kind = 'character' AND c.label = b.character_label
