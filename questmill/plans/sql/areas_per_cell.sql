-- uses: entity_cells
SELECT row_number() OVER (ORDER BY count(*), map_cell NULLS LAST) - 1 AS position, map_cell,
       count(*) AS areas
FROM (SELECT DISTINCT map_cell, parent_id FROM entity_cells WHERE kind = 'sign')
GROUP BY map_cell
