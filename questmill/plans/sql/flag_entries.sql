-- uses: flag_data_rows
-- The last waypoint and boss data row of each id.
SELECT *, count(*) OVER (PARTITION BY kind, id) AS copies
FROM flag_data_rows
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY row_no DESC) = 1
