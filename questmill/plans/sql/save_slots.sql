-- uses: readable_saves
-- One row per readable upload and slot, with the slot's profile and detail.
SELECT upload_id, account_id, version, slot::INT AS slot, active_flags[slot + 1] AS active,
       profiles[slot + 1] AS profile, slot_data[slot + 1] AS detail
FROM (SELECT *, unnest(range(slots)) AS slot FROM readable_saves)
