-- uses: item_data_rows
-- The last weapon and goods data row of each id.
SELECT *, count(*) OVER (PARTITION BY kind, id) AS copies
FROM item_data_rows
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY row_no DESC, file_name DESC) = 1
