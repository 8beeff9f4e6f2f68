-- uses: stream_latest_save, player_card, loadout_report, progress_report
SELECT account_id, upload_id, s.version, slot, handle, level, bosses, waypoints,
       (SELECT count(*) FROM loadout_report r WHERE r.account_id = s.account_id AND NOT is_empty)
           AS equipped,
       (SELECT count(*) FROM progress_report r WHERE r.account_id = s.account_id) AS places
FROM stream_latest_save s LEFT JOIN player_card USING (account_id)
