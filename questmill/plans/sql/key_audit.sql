SELECT kind, key_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_keys,
       count(*) FILTER (n > 1) AS repeated_keys, max(n) = 1 AS is_unique
FROM (
    SELECT kind, 'id' AS key_name, id AS value, count(*) AS n FROM entity_rows GROUP BY ALL
    UNION ALL
    SELECT kind, 'eventflag_id', eventflag_id, count(*) FROM entity_rows
    WHERE kind IN ('waypoint', 'boss') GROUP BY ALL
)
GROUP BY kind, key_name
