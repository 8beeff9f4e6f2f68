-- uses: effective_messages
SELECT lang, tag, id, dlc, lag(dlc) OVER files AS old_dlc, lag(text) OVER files AS old_text,
       text AS new_text
FROM effective_messages
WINDOW files AS (PARTITION BY lang, tag, id ORDER BY file_name)
QUALIFY row_number() OVER files > 1 AND old_text IS DISTINCT FROM new_text
