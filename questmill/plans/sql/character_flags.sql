-- uses: latest_slots, slot_flags
-- One row per current character and flag that it has set.
SELECT account_id, slot, level,
       block * 1000 + byte_offset % 125 * 8 + 7 - log2(bit_mask)::INT AS flag_id
FROM (SELECT account_id, upload_id, slot, profile.level FROM latest_slots)
JOIN slot_flags USING (upload_id, slot)
JOIN flag_blocks ON block_slot = byte_offset // 125
WHERE level > 0
