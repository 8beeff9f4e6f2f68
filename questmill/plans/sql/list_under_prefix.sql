-- uses: named_entries
SELECT entry_id, path, segments[1] AS next_segment, len(segments)::INT AS depth,
       len(segments) = 1 AS is_file,
       row_number() OVER (ORDER BY len(segments) = 1, path, entry_id) - 1 AS position
FROM (SELECT *, string_split(path[6:], '/') AS segments FROM named_entries)
WHERE starts_with(path, '/map/')
