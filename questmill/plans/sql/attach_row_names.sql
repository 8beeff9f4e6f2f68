SELECT e.row_no, l.line_no, e.kind, e.id, l.line[strpos(l.line, ' ') + 1:] AS row_name
FROM entity_rows e
LEFT JOIN name_lists l
  ON l.list_name = e.kind
 AND try_cast(regexp_extract(l.line, '^([0-9]{1,18}) ', 1) AS BIGINT) = e.id
