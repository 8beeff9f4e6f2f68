-- uses: save_slots
-- One row per upload, slot and set bit, as the byte and the mask that address it.
SELECT upload_id, slot, byte_offset, bit_mask
FROM (
    SELECT *, unnest([128, 64, 32, 16, 8, 4, 2, 1]) AS bit_mask
    FROM (
        SELECT upload_id, slot, unnest(range(len(bytes))) AS byte_offset, unnest(bytes) AS byte
        FROM (SELECT upload_id, slot, regexp_extract_all(hex(detail.event_flags), '..') AS bytes
              FROM save_slots)
    )
    WHERE byte <> '00'
)
WHERE ('0x' || byte)::INT & bit_mask <> 0
