-- uses: readable_saves
-- The readable uploads whose version is above that of all earlier ones of their account.
SELECT account_id, upload_id, version, file_size, format_version
FROM readable_saves s
WHERE NOT EXISTS (
    SELECT 1 FROM readable_saves earlier
    WHERE earlier.account_id = s.account_id AND earlier.upload_id < s.upload_id
      AND earlier.version >= s.version
)
