SELECT account_id, max(version) FILTER (file_exists) AS observed_version,
       max(version) FILTER (profiles IS NOT NULL AND slot_data IS NOT NULL) AS served_version,
       CASE WHEN NOT arg_max(file_exists, upload_id) THEN 'missing'
            WHEN served_version = observed_version THEN 'current'
            ELSE 'stale' END AS status
FROM saves
GROUP BY account_id
