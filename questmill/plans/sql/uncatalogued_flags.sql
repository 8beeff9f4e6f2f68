-- uses: character_flags
SELECT flag_id, count(*) AS characters, count(DISTINCT account_id) AS accounts,
       min(level) AS lowest_level
FROM character_flags ANTI JOIN entity_rows ON eventflag_id = flag_id
GROUP BY flag_id
