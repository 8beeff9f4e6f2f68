-- uses: latest_slots, set_entries, boss_catalog
WITH characters AS (
    SELECT upload_id, slot, profile.level, octet_length(detail.event_flags) AS bitmap_bytes
    FROM latest_slots
    WHERE profile.level > 0
), counts AS (
    SELECT id AS boss_id,
           (SELECT count(*) FROM characters WHERE bitmap_bytes > b.byte_offset) AS eligible,
           coalesce(victors, 0) AS defeated, lowest_level
    FROM boss_catalog b
    LEFT JOIN (SELECT id, count(*) AS victors, min(level) AS lowest_level
               FROM characters JOIN set_entries USING (upload_id, slot)
               WHERE kind = 'boss' GROUP BY id) USING (id)
)
SELECT boss_id, eligible, defeated, defeated / nullif(eligible, 0) AS rate, lowest_level FROM counts
