-- uses: resolve_definitions, record_version_census
-- The settings records that are as wide as the latest version of their definition.
SELECT r.*
FROM param_records r
JOIN resolve_definitions USING (param)
JOIN record_version_census USING (param)
WHERE version = latest_version AND octet_length(payload) = record_width
