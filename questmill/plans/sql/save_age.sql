WITH ages AS (
    SELECT account_id, make_timestamp(max(version) * 1000000) AS saved_at,
           (SELECT floor(epoch(max(received_at)))::BIGINT FROM saves) - max(version) AS age_seconds
    FROM saves
    WHERE file_exists
    GROUP BY account_id
)
SELECT account_id, saved_at, age_seconds, abs(age_seconds) // max(seconds) AS amount,
       arg_max(unit, seconds) AS unit
FROM ages
JOIN (VALUES ('second', 1), ('minute', 60), ('hour', 3600), ('day', 86400), ('week', 604800),
             ('month', 2628000), ('year', 31536000)) u(unit, seconds)
  ON seconds <= greatest(abs(age_seconds), 1)
GROUP BY account_id, saved_at, age_seconds
