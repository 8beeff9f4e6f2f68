-- uses: attach_row_names
SELECT row_no, id, row_name AS label,
       string_split(regexp_replace(row_name, '^\[', ''), '] ')[1] AS place_label,
       string_split(regexp_replace(row_name, '^\[', ''), '] ')[2] AS character_label
FROM attach_row_names
WHERE kind = 'boss'
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY line_no) = 1
