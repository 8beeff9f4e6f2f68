-- uses: item_sheet
-- The data rows of the weapon and goods catalogs.
SELECT *, ['Normal', 'KeyItem', 'Crafting', 'Remembrance', 'None4', 'Sorcery', 'None6', 'Spirit',
           'NamedSpirit', 'Wondrous', 'Tear', 'Container', 'Info', 'None13', 'Reinforcement',
           'GreatRune', 'Incantation', 'SorceryBuff', 'IncantationBuff'][type_code + 1] AS type_name
FROM item_sheet
WHERE name_engus NOT IN ('[ERROR]', 'DLC dummy') AND (kind = 'weapon' OR type_code BETWEEN 0 AND 18)
