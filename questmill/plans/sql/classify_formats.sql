-- uses: file_extensions
WITH signatures(preference, label, magic, start) AS (
    VALUES (1, 'ZIP', 'PK\x03\x04', 0), (2, 'GZIP', '\x1F\x8B', 0), (3, 'ZLIB', '\x78\x9C', 0),
           (4, 'TAR', 'ustar', 257), (6, 'DRB', '\x00BRD', 0), (7, 'TXT', '#BOM', 0),
           (8, 'LUA', 'Lua', 1), (9, 'ITL', 'ITLIMITER_INFO', 12), (10, 'MTD', 'MTD ', 44),
           (11, 'PNG', 'PNG', 1), (12, 'SIB', 'SIB ', 40), (13, 'XML', '<?xml', 0)
    UNION ALL
    SELECT 5, trim(replace(magic, '\x00', '')), magic, 0
    FROM unnest(['AISD', 'BDF3', 'BDF4', 'BHF3', 'BHF4', 'BND3', 'BND4', 'DDS ', 'DLSE', 'DRB\x00',
                 'EDF\x00', 'ELD\x00', 'ENFL', 'FSSL', 'EVD\x00', 'DFPN', 'TAE ', 'TPF\x00', 'FEV',
                 'FSB', 'GFX', 'FLVER\x00']) t(magic)
)
SELECT path, arg_min(label, preference) AS detected,
       if(upper(extension) = 'ENTRYFILELIST', 'ENFL', upper(extension)) AS by_extension,
       coalesce(detected, by_extension) AS format
FROM file_extensions
LEFT JOIN signatures ON content[start + 1 : start + octet_length(magic::BLOB)] = magic::BLOB
GROUP BY path, extension
