-- uses: save_slots
SELECT upload_id, slot, account_id, version, profile.total_runes AS profile_total,
       detail.total_runes AS detail_total, profile_total - detail_total AS difference
FROM save_slots
WHERE profile_total IS DISTINCT FROM detail_total
