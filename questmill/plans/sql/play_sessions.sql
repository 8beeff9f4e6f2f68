SELECT account_id, session_no, min(version) AS first_version, max(version) AS last_version,
       max(version) - min(version) AS duration_seconds, count(*) AS save_count
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY account_id ORDER BY version)
        AS session_no
    FROM (
        SELECT *, version - lag(version) OVER (PARTITION BY account_id ORDER BY version) AS pause
        FROM (SELECT DISTINCT account_id, version FROM saves WHERE file_exists)
    )
)
GROUP BY account_id, session_no
