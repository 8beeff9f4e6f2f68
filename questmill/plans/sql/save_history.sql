-- uses: readable_saves
-- The first readable upload of each account and version, with the one before it.
SELECT account_id, version, min(upload_id) AS upload_id,
       lag(min(upload_id)) OVER (PARTITION BY account_id ORDER BY version) AS previous_upload_id
FROM readable_saves
GROUP BY account_id, version
