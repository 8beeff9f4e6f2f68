-- uses: flag_entries
SELECT id, place_id AS map_text_id, * EXCLUDE (row_no, kind, id, place_id)
FROM flag_entries
WHERE kind = 'boss'
