-- uses: accepted_saves
SELECT *, count(*) OVER (PARTITION BY account_id) AS loads
FROM accepted_saves
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY upload_id DESC) = 1
