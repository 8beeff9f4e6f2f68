SELECT utc::DATE AS request_date, icon_id, count(DISTINCT request_id) AS requests,
       min(utc) AS first_requested, max(utc) AS last_requested
FROM (SELECT *, make_timestamp(epoch_us(requested_at)) AS utc FROM icon_requests)
WHERE path NOT IN (SELECT path FROM stage_files)
GROUP BY ALL
