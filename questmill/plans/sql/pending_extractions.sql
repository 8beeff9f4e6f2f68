-- uses: named_entries
SELECT target, count(*) OVER (PARTITION BY target) AS entries, entry_id, pack, file_offset,
       padded_size AS size
FROM named_entries
WHERE target IS NOT NULL AND target NOT IN (SELECT path FROM stage_files)
QUALIFY row_number() OVER (PARTITION BY target ORDER BY entry_id) = 1
