-- uses: latest_slots
SELECT account_id, slot, upload_id, version, profile.name, profile.level, profile.seconds_played,
       detail.deaths
FROM latest_slots
WHERE profile.level > 0
