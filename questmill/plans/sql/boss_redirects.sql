-- uses: split_boss_labels
SELECT e.row_no, t.row_no AS target_row_no, e.id, e.eventflag_id, b.label, t.label AS target_label
FROM entity_rows e
JOIN split_boss_labels b USING (row_no)
LEFT JOIN split_boss_labels t ON t.id = e.eventflag_id
WHERE e.eventflag_id <> e.id
