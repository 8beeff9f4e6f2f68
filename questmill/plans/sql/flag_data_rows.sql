-- uses: waypoint_sheet, boss_sheet, flag_addresses
-- The data rows of the waypoint and boss catalogs.
SELECT a.*, map_id AS place_id, name_zhocn, name_jpnjp, name_engus,
       mapname_zhocn, mapname_jpnjp, mapname_engus
FROM waypoint_sheet JOIN flag_addresses a USING (row_no)
WHERE map_id > 0
UNION ALL
SELECT a.*, map_text_id, name_zhocn, name_jpnjp, name_engus,
       mapname_zhocn, mapname_jpnjp, mapname_engus
FROM boss_sheet JOIN flag_addresses a USING (row_no)
WHERE name_engus IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.eventflag_id ORDER BY row_no) = 1
