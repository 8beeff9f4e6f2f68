-- uses: latest_slots, set_entries
SELECT account_id, version, slot, profile.name,
       profile.name || '#' || right(account_id, 4) AS handle,
       profile.level, (profile.seconds_played * 20 + 3600) // 7200 / 10 AS hours,
       detail.runes, detail.deaths, coalesce(bosses, 0) AS bosses,
       coalesce(waypoints, 0) AS waypoints,
       detail.attrs[1] AS vigor, detail.attrs[2] AS mind, detail.attrs[3] AS endurance,
       detail.attrs[4] AS strength, detail.attrs[5] AS dexterity, detail.attrs[6] AS intelligence,
       detail.attrs[7] AS faith, detail.attrs[8] AS arcane,
       detail.hp[1] AS hp_current, detail.hp[2] AS hp_max, detail.hp[3] AS hp_base,
       100 * hp_current / nullif(hp_max, 0) AS hp_percent,
       detail.fp[1] AS fp_current, detail.fp[2] AS fp_max, detail.fp[3] AS fp_base,
       100 * fp_current / nullif(fp_max, 0) AS fp_percent,
       detail.sp[1] AS sp_current, detail.sp[2] AS sp_max, detail.sp[3] AS sp_base,
       100 * sp_current / nullif(sp_max, 0) AS sp_percent
FROM latest_slots
LEFT JOIN (SELECT upload_id, slot, count(*) FILTER (kind = 'boss') AS bosses,
                  count(*) FILTER (kind = 'waypoint') AS waypoints
           FROM set_entries GROUP BY ALL) USING (upload_id, slot)
WHERE is_shown
