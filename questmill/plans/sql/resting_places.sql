-- uses: latest_slots, waypoint_catalog
SELECT account_id, slot, detail.last_waypoint_id AS waypoint_id,
       coalesce(name_zhocn, name_engus) AS name,
       coalesce(mapname_zhocn, mapname_engus) AS place_name,
       try_cast('0x' || hex(detail.event_flags[byte_offset + 1 : byte_offset + 1]) AS INT)
           & bit_mask <> 0 AS is_unlocked
FROM latest_slots LEFT JOIN waypoint_catalog ON id = detail.last_waypoint_id
WHERE is_shown
