-- uses: name_candidates, name_dictionary
SELECT c.kind, label, d.id AS text_id, if(d.id IS NULL, NULL, c.candidate) AS candidate,
       d.text = c.candidate AS is_exact
FROM name_candidates c
LEFT JOIN name_dictionary d
  ON d.kind = c.kind
 AND d.normal = lower(regexp_replace(replace(c.candidate, '''s ', ''), '[-, ]', '', 'g'))
QUALIFY row_number() OVER (
    PARTITION BY c.kind, label
    ORDER BY d.id IS NULL, position, d.text <> c.candidate, file_name, entry_no) = 1
