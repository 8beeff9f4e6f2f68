-- The entities with the key of their map cell.
SELECT *, printf('%02d_%02d_%02d', area_no, grid_x, grid_z) AS map_cell FROM entity_rows
