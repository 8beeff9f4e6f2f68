-- uses: effective_messages
-- The English place and character names with their normalized spelling.
SELECT if(tag = 'PlaceName', 'place', 'character') AS kind, id, text, file_name, entry_no,
       lower(regexp_replace(replace(text, '''s ', ''), '[-, ]', '', 'g')) AS normal
FROM effective_messages
WHERE lang = 'engus' AND tag IN ('PlaceName', 'NpcName') AND text IS NOT NULL
