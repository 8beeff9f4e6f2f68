-- DuckDB lowers each letter on its own, so this does not hold for a dotted İ or a final Σ.
WITH normal AS (
    SELECT path_hash,
           lower(if(starts_with(path, '/'), '/', '') || coalesce(array_to_string(
               list_filter(string_split(path, '/'), lambda s: s NOT IN ('', '.')), '/'), ''))
               AS normal_path
    FROM (SELECT path_hash, replace(path, '\', '/') AS path FROM path_dictionary)
)
SELECT path_hash, normal_path,
       left(normal_path, length(normal_path) - length(base_name)) AS folder, base_name,
       if(contains(base_name[2:], '.'), string_split(base_name, '.')[-1], '') AS extension,
       sha256(normal_path) AS path_sha256, count(*) OVER (PARTITION BY normal_path) AS spellings
FROM (SELECT *, string_split(normal_path, '/')[-1] AS base_name FROM normal)
