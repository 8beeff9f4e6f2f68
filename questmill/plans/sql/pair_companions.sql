-- uses: file_extensions
SELECT header_path, header_size, data_path, octet_length(d.content) AS data_size
FROM (
    SELECT path AS header_path, octet_length(content) AS header_size,
           CASE WHEN contains(extension, 'bhd')
                THEN left(path, -length(extension)) || replace(extension, 'bhd', 'bdt')
           END AS data_path
    FROM file_extensions
    WHERE content[1:4] = 'BHF4'::BLOB
)
LEFT JOIN stage_files d ON d.path = data_path
