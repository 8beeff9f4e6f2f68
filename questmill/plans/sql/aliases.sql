-- The last alias of each text in each alias list.
SELECT list_name[7:] AS kind, left(line, strpos(line, chr(9)) - 1) AS text,
       arg_max(line[strpos(line, chr(9)) + 1:], line_no) AS alias
FROM name_lists
WHERE starts_with(list_name, 'alias_') AND contains(line, chr(9))
GROUP BY ALL
