-- uses: latest_slots, set_entries
SELECT account_id, id AS boss_id, slot, eventflag_id, place_id AS map_text_id,
       coalesce(name_zhocn, name_engus) AS name,
       coalesce(mapname_zhocn, mapname_engus) AS place_name
FROM latest_slots JOIN set_entries USING (upload_id, slot)
WHERE is_shown AND kind = 'boss'
