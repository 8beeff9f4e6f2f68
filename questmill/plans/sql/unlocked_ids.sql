-- uses: latest_slots, slot_flags, flag_data_rows
SELECT account_id, slot, kind, coalesce(ids, []) AS ids
FROM (SELECT account_id, upload_id, slot, unnest(['boss', 'waypoint']) AS kind FROM latest_slots)
LEFT JOIN (SELECT upload_id, slot, kind, list(id ORDER BY row_no) AS ids
           FROM slot_flags JOIN flag_data_rows USING (byte_offset, bit_mask)
           GROUP BY ALL) USING (upload_id, slot, kind)
