-- Each readable upload once, with its number of slots.
SELECT *, least(len(profiles), len(slot_data))::INT AS slots
FROM saves
WHERE profiles IS NOT NULL AND slot_data IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upload_id) = 1
