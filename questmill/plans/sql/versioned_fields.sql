-- The fields valid at each version of each definition, with their offset and the record's width.
SELECT f.*, version,
       (sum(width) OVER (PARTITION BY def_name, version ORDER BY field_no) - width)::BIGINT
           AS start,
       (sum(width) OVER (PARTITION BY def_name, version))::BIGINT AS record_width
FROM param_fields f
JOIN (SELECT DISTINCT def_name, unnest([0, first_version, removed_version]) AS version
      FROM param_fields) USING (def_name)
WHERE first_version <= version AND (removed_version = 0 OR removed_version > version)
