SELECT entry_id, pack, file_offset,
       if(file_offset > reach, 'gap', 'overlap') AS issue,
       if(file_offset > reach, file_offset - reach, least(reach - file_offset, padded_size))
           AS bytes
FROM (
    SELECT *, max(file_offset + padded_size) OVER (
        PARTITION BY pack ORDER BY file_offset, entry_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM pack_index
    WHERE padded_size > 0
)
WHERE file_offset <> reach
