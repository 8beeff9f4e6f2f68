-- The staged files with the extension of their base name.
SELECT path, content, if(contains(base[2:], '.'), string_split(base, '.')[-1], '') AS extension
FROM (SELECT *, string_split(path, '/')[-1] AS base FROM stage_files)
