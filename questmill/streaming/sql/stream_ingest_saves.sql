SELECT DISTINCT upload_id, account_id, version, file_size,
       CASE WHEN profiles IS NOT NULL AND slot_data IS NOT NULL THEN 'ok'
            WHEN NOT file_exists THEN 'missing'
            ELSE 'unreadable' END AS status,
       if(status = 'ok', least(len(profiles), len(slot_data)), NULL)::INT AS slots,
       if(file_exists, floor(epoch(received_at))::BIGINT - version, NULL) AS delay_seconds
FROM saves
