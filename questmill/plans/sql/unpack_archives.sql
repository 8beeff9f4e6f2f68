-- uses: named_entries, entry_payloads
WITH unpacked AS (
    SELECT target, arg_min(payload, entry_id) AS payload
    FROM named_entries JOIN entry_payloads USING (entry_id)
    GROUP BY target
)
SELECT entry_id, pack, e.path, padded_size AS size, nullif(unpadded_size, 0) AS actual_size,
       octet_length(coalesce(s.content, u.payload)) AS on_disk_size, checksum, path_hash,
       file_offset, upper(sha256(coalesce(s.content, u.payload))) AS stored_sha256
FROM named_entries e
LEFT JOIN stage_files s ON s.path = e.target
LEFT JOIN unpacked u ON u.target = e.target
