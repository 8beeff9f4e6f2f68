-- uses: unpack_archives
WITH paths AS (
    SELECT path, on_disk_size, count(*) AS entries, unnest(range(1, length(path) + 1)) AS cut
    FROM unpack_archives WHERE path LIKE '/%' AND on_disk_size IS NOT NULL
    GROUP BY path, on_disk_size
), below AS (
    SELECT *, substr(path, 1, cut) AS directory, string_split(substr(path, cut + 1), '/') AS rest
    FROM paths WHERE directory LIKE '%/' AND directory NOT LIKE '%//%'
), children AS (
    SELECT directory, rest[1] AS next_segment, sum(entries)::BIGINT AS entry_count,
           sum(if(len(rest) = 1, entries, 0))::BIGINT AS file_count,
           sum(on_disk_size)::BIGINT AS stored_bytes,
           last(path ORDER BY len(rest) = 1, path) AS last_path
    FROM below GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY directory ORDER BY entry_count, next_segment) - 1 AS position
FROM children
