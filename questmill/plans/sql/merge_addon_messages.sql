-- uses: effective_messages
SELECT lang, tag, id, text, dlc, count(*) OVER (PARTITION BY lang, tag, id) AS files
FROM effective_messages
QUALIFY row_number() OVER (PARTITION BY lang, tag, id ORDER BY dlc DESC NULLS LAST) = 1
