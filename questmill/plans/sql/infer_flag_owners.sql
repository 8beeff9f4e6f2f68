-- uses: character_flags, uncatalogued_flags
WITH boss_flags AS (
    SELECT account_id, slot, flag_id AS boss_flag_id,
           count(*) OVER (PARTITION BY flag_id) AS victors
    FROM character_flags
    WHERE flag_id IN (SELECT eventflag_id FROM entity_rows WHERE kind = 'boss')
)
SELECT flag_id, boss_flag_id, count(*) AS both_set,
       count(*) / (characters + victors - count(*)) AS similarity
FROM uncatalogued_flags
JOIN character_flags USING (flag_id)
JOIN boss_flags USING (account_id, slot)
WHERE characters >= 10
GROUP BY flag_id, boss_flag_id, characters, victors
HAVING similarity >= 0.9
QUALIFY row_number() OVER (PARTITION BY flag_id ORDER BY similarity DESC, boss_flag_id) = 1
