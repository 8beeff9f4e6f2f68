SELECT DISTINCT request_id, icon_id, content IS NOT NULL AS found,
       'data:image/png;base64,' || coalesce(base64(content), '') AS data_uri
FROM icon_requests LEFT JOIN stage_files f ON f.path = printf('icons/icon_%05d.png', icon_id)
