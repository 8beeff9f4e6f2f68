WITH icons AS (
    SELECT DISTINCT icon_id, printf('icons/icon_%05d.png', icon_id) AS target,
           printf('menu/hi/00_solo/MENU_Knowledge_%05d.dds', icon_id) AS source
    FROM entity_rows
    WHERE kind IN ('weapon', 'goods') AND icon_id IS NOT NULL
), measured AS (
    SELECT icon_id, target, content, target IN (SELECT path FROM stage_files) AS is_kept,
           ('0x0' || regexp_replace(
               hex(content[13:16]), '(..)(..)(..)(..)', '\4\3\2\1'))::BIGINT AS h,
           ('0x0' || regexp_replace(
               hex(content[17:20]), '(..)(..)(..)(..)', '\4\3\2\1'))::BIGINT AS w
    FROM icons LEFT JOIN stage_files ON path = source
)
SELECT icon_id,
       CASE WHEN is_kept THEN 'kept'
            WHEN content IS NULL THEN 'missing'
            WHEN content[1:4] = 'DDS '::BLOB AND w > 0 AND h > 0
                 AND octet_length(content) = 128 + 4 * w::HUGEINT * h THEN 'converted'
            ELSE 'failed' END AS status,
       if(status IN ('kept', 'converted'), target, NULL) AS path,
       if(status = 'converted', w, NULL)::INT AS width,
       if(status = 'converted', h, NULL)::INT AS height,
       if(status = 'converted',
          sha256(unhex(regexp_replace(hex(content[129:]), '(..)(..)(..)(..)', '\3\2\1\4', 'g'))),
          NULL) AS rgba_sha256
FROM measured
