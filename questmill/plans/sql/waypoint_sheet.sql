-- uses: align_messages
WITH texts AS (
    SELECT *, count(*) OVER (PARTITION BY tag, id) AS n FROM align_messages
    QUALIFY row_number() OVER (PARTITION BY tag, id ORDER BY file_name DESC) = 1
), areas AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS n FROM entity_rows WHERE kind = 'area'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1
)
SELECT w.row_no, w.id, w.parent_id AS map_id, w.eventflag_id, w.text_id, a.text_id AS map_text_id,
       p.text_zhocn AS name_zhocn, p.text_jpnjp AS name_jpnjp, p.text_engus AS name_engus,
       m.text_zhocn AS mapname_zhocn, m.text_jpnjp AS mapname_jpnjp, m.text_engus AS mapname_engus,
       coalesce(a.n > 1 OR p.n > 1 OR m.n > 1, false) AS ambiguous
FROM entity_rows w
LEFT JOIN areas a ON a.id = w.parent_id
LEFT JOIN texts p ON p.tag = 'PlaceName' AND p.id = w.text_id
LEFT JOIN texts m ON m.tag = 'MenuText' AND m.id = a.text_id
WHERE w.kind = 'waypoint'
