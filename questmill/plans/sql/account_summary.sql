-- uses: readable_saves
SELECT account_id, upload_id, version, [p.name FOR p IN profiles[:slots]] AS slot_names,
       len([p FOR p IN profiles[:slots] IF p.level > 0])::INT AS slot_count,
       coalesce(list_position(active_flags, true) - 1, 0) AS active_slot,
       coalesce(selected_slot, active_slot) AS shown_slot
FROM readable_saves
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC, upload_id) = 1
