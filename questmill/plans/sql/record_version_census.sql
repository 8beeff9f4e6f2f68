-- uses: resolve_definitions, versioned_fields
WITH layouts AS (
    SELECT param, version,
           coalesce(string_agg(field_name, ',' ORDER BY field_no), '') AS field_names,
           coalesce(sum(width), 0)::BIGINT AS record_width
    FROM resolve_definitions
    JOIN (SELECT DISTINCT def_name, unnest([0, first_version, removed_version]) AS version
          FROM param_fields) USING (def_name)
    LEFT JOIN versioned_fields USING (def_name, version)
    GROUP BY param, version
)
SELECT *, (SELECT count(*) FROM param_records r
           WHERE r.param = l.param AND octet_length(payload) = l.record_width) AS fitting_records
FROM layouts l
