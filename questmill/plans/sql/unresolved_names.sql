-- uses: resolved_bosses
SELECT 'place' AS kind, min(row_no) AS first_row_no, place_label, character_label,
       count(*) AS boss_rows
FROM resolved_bosses
WHERE place_label <> '' AND map_text_id IS NULL
GROUP BY place_label, character_label
UNION ALL
SELECT 'character', min(row_no), NULL, character_label, count(*)
FROM resolved_bosses
WHERE character_label <> '' AND npc_text_id IS NULL
GROUP BY character_label
