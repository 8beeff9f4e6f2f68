SELECT lang, file_name,
       row_number() OVER (PARTITION BY lang, file_name ORDER BY entry_no) - 1 AS position, id, text
FROM messages
