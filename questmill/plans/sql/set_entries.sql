-- uses: slot_flags, flag_entries
-- One row per upload, slot and catalog entry that is set there.
SELECT upload_id, slot, e.* FROM slot_flags JOIN flag_entries e USING (byte_offset, bit_mask)
