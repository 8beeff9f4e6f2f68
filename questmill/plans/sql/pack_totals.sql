-- uses: named_entries
SELECT pack, count(*) AS entries, sum(padded_size)::BIGINT AS total_bytes,
       count(path) AS named_entries,
       count(DISTINCT path_hash) FILTER (path IS NULL) AS unknown_hashes,
       coalesce(sum(padded_size) FILTER (path IS NULL), 0)::BIGINT AS unknown_bytes,
       coalesce(sum(padded_size - unpadded_size) FILTER (unpadded_size <> 0), 0)::BIGINT
           AS padding_bytes
FROM named_entries
GROUP BY pack
