-- uses: named_entries
SELECT path[:n] AS directory, (len(string_split(path[:n], '/')) - 2)::INT AS depth,
       count(*) AS entry_count, count(*) FILTER (NOT contains(path[n + 1:], '/')) AS direct_files,
       sum(padded_size)::BIGINT AS total_bytes, count(DISTINCT pack) AS packs
FROM (SELECT *, unnest(generate_series(1, length(path))) AS n FROM named_entries)
WHERE starts_with(path, '/') AND path[n] = '/'
GROUP BY path[:n]
