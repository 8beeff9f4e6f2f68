-- uses: latest_slots, set_entries, waypoint_catalog
WITH entered AS (
    SELECT account_id, place_id AS map_id, octet_length(detail.event_flags) AS bitmap_bytes,
           list(id) AS unlocked
    FROM latest_slots JOIN set_entries USING (upload_id, slot)
    WHERE is_shown AND kind = 'waypoint'
    GROUP BY ALL
)
SELECT account_id, id AS waypoint_id, map_id,
       if(byte_offset < bitmap_bytes, list_contains(unlocked, id), NULL) AS is_set
FROM entered JOIN waypoint_catalog USING (map_id)
