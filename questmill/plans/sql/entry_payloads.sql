-- The bytes of each readable pack entry.
SELECT entry_id, unhex(string_agg(hex(piece), '' ORDER BY chunk_no)) AS payload
FROM (
    SELECT entry_id, padded_size, chunk_no,
           content[greatest(file_offset - chunk_no * 4096, 0) + 1
                   : least(file_offset + padded_size - chunk_no * 4096, 4096)] AS piece
    FROM pack_index JOIN pack_chunks USING (pack)
    WHERE padded_size > 0
      AND chunk_no BETWEEN file_offset // 4096 AND (file_offset + padded_size - 1) // 4096
)
GROUP BY entry_id, padded_size
HAVING sum(octet_length(piece)) = padded_size
UNION ALL
SELECT entry_id, ''::BLOB FROM pack_index WHERE padded_size = 0
