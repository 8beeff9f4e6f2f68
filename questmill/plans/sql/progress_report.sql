-- uses: latest_slots, set_entries, flag_entries
SELECT account_id, slot, s.kind, s.place_id, coalesce(mapname_zhocn, mapname_engus) AS place_name,
       count(*) AS n_set, n_total
FROM latest_slots
JOIN set_entries s USING (upload_id, slot)
JOIN (SELECT kind, place_id, count(*) AS n_total FROM flag_entries GROUP BY ALL) t
  ON t.kind = s.kind AND t.place_id IS NOT DISTINCT FROM s.place_id
GROUP BY ALL
