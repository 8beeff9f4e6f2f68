-- The last entry per language, file and id, with the tag and add-on of its file.
SELECT *, if(dlc IS NULL, file_name, left(file_name, -length(dlc) - 1)) AS tag
FROM (SELECT *, nullif(regexp_extract(file_name, '_(dlc[^_]*)$', 1), '') AS dlc FROM messages)
QUALIFY row_number() OVER (PARTITION BY lang, file_name, id ORDER BY entry_no DESC) = 1
