-- uses: split_boss_labels, aliases
WITH RECURSIVE expansion(kind, label, way, candidate, rules) AS (
    SELECT kind, label, []::INT[], label, kind
    FROM (
        SELECT 'place' AS kind, place_label AS label FROM split_boss_labels
        UNION SELECT 'character', character_label FROM split_boss_labels
    )
    WHERE label <> ''
    UNION ALL
    SELECT kind, label, list_append(way, step), child, if(step = 0, 'none', 'place')
    FROM (
        SELECT *, CASE
            WHEN alias IS NOT NULL THEN if(step = 0, alias, NULL)
            WHEN step = 1 AND rules = 'place' AND cut > 0
                THEN nullif(candidate[cut + 3:], 'Lesser Shrine')
            WHEN step = 2 AND rules = 'place' AND cut > 0 THEN left(candidate, cut - 1)
            WHEN step = 3 AND rules = 'place'
                THEN nullif(regexp_replace(candidate, '( Entrance| Midway)$', ''), candidate)
            WHEN step = 3
                THEN nullif(regexp_replace(candidate, '(s| \(Solo\)| \(Duo\))$', ''), candidate)
        END AS child
        FROM (
            SELECT e.*, a.alias, strpos(candidate, ' - ') AS cut, unnest([0, 1, 2, 3]) AS step
            FROM expansion e LEFT JOIN aliases a ON a.kind = e.kind AND a.text = e.candidate
            WHERE rules <> 'none'
        )
    )
    WHERE child <> '' OR (child = '' AND step = 0)
)
SELECT kind, label, row_number() OVER (PARTITION BY kind, label ORDER BY way) - 1 AS position,
       candidate
FROM expansion
