-- uses: entry_payloads
SELECT entry_id, pack, upper(sha256(payload)) AS computed_sha256,
       CASE WHEN payload IS NULL THEN 'unreadable'
            WHEN checksum IS NULL THEN 'unchecked'
            WHEN lower(checksum) = sha256(payload) THEN 'ok'
            ELSE 'mismatch' END AS status
FROM pack_index LEFT JOIN entry_payloads USING (entry_id)
