-- uses: aliases
WITH definitions AS (
    SELECT def_name, max(greatest(first_version, removed_version)) AS latest_version
    FROM param_fields
    GROUP BY def_name
), chosen AS (
    SELECT param, records, CASE
        WHEN param IN (SELECT def_name FROM definitions) THEN [param, 'exact']
        WHEN shorter IN (SELECT def_name FROM definitions) THEN [shorter, 'minus_param']
        WHEN longer IN (SELECT def_name FROM definitions) THEN [longer, 'plus_param']
        WHEN stem IN (SELECT def_name FROM definitions) THEN [stem, 'minus_part']
        WHEN alias IS NOT NULL THEN [alias, 'alias']
        ELSE [param, 'none'] END AS choice
    FROM (
        SELECT param, count(*) AS records, regexp_replace(param, 'Param$', '') AS shorter,
               param || 'Param' AS longer, regexp_replace(param, '_[^_]*$', '') AS stem
        FROM param_records
        GROUP BY param
    )
    LEFT JOIN aliases ON kind = 'definition' AND text = param
)
SELECT param, choice[1] AS def_name, choice[2] AS rule, latest_version, records
FROM chosen LEFT JOIN definitions d ON d.def_name = choice[1]
