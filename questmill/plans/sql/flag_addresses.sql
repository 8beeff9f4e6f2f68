SELECT row_no, kind, id, eventflag_id, block,
       block_slot * 125 + eventflag_id % 1000 // 8 AS byte_offset,
       (128 >> (eventflag_id % 8))::INT AS bit_mask
FROM entity_rows JOIN flag_blocks ON eventflag_id >= 0 AND block = eventflag_id // 1000
WHERE kind IN ('waypoint', 'boss')
