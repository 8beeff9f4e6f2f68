-- uses: named_entries
SELECT prefix, segments[1] AS next_segment, count(*) AS entry_count,
       count(*) FILTER (len(segments) = 1) AS file_count,
       last(path ORDER BY len(segments) = 1, path) AS last_path,
       row_number() OVER (PARTITION BY prefix ORDER BY count(*), segments[1]) - 1 AS position
FROM (
    SELECT prefix, path, string_split(path[length(prefix) + 1:], '/') AS segments
    FROM named_entries JOIN (VALUES ('/'), ('/map/')) p(prefix) ON starts_with(path, prefix)
)
GROUP BY prefix, segments[1]
