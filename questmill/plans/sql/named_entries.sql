-- Pack entries with their path and target, both null for an unknown hash.
SELECT i.*, d.path, CASE WHEN starts_with(d.path, '/') THEN d.path[2:] ELSE d.path END AS target
FROM pack_index i LEFT JOIN path_dictionary d USING (path_hash)
