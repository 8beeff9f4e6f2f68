-- uses: save_slots
SELECT upload_id, slot, account_id, version, coalesce(active, false) AS active,
       profile.name, profile.level, profile.seconds_played, profile.total_runes,
       detail.runes, detail.deaths, detail.last_waypoint_id,
       CASE WHEN octet_length(profile.map_id) = 4
            THEN ('0x' || regexp_replace(
                hex(profile.map_id), '(..)(..)(..)(..)', '\4\3\2\1'))::BIGINT
       END AS map_id
FROM save_slots
