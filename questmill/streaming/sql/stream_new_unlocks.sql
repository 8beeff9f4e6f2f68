-- uses: accepted_saves, save_slots, set_entries
SELECT a.upload_id, e.slot, e.kind, e.id, a.account_id, a.version
FROM (SELECT *, lag(upload_id) OVER (PARTITION BY account_id ORDER BY upload_id) AS previous_id
      FROM accepted_saves) a
JOIN set_entries e ON e.upload_id = a.upload_id
JOIN (SELECT upload_id, slot FROM save_slots WHERE detail.event_flags IS NOT NULL) earlier
  ON earlier.upload_id = previous_id AND earlier.slot = e.slot
ANTI JOIN set_entries had
  ON had.upload_id = previous_id AND had.slot = e.slot AND had.kind = e.kind AND had.id = e.id
