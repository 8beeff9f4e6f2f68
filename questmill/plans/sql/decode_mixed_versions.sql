-- uses: versioned_cells
SELECT record_no, id, version,
       max(int_value) FILTER (field_name = 'price') AS price,
       max(float_value) FILTER (field_name = 'weight') AS weight,
       max(int_value) FILTER (field_name = 'defense') AS defense,
       max(int_value) FILTER (field_name = 'wear') AS wear,
       max(int_value) FILTER (field_name = 'body_part') AS body_part,
       max(float_value) FILTER (field_name = 'poise') AS poise,
       max(text_value) FILTER (field_name = 'model_code') AS model_code,
       max(int_value) FILTER (field_name = 'resist') AS resist,
       max(text_value) FILTER (field_name = 'pad') AS pad
FROM versioned_cells
WHERE param = 'ArmorParam'
GROUP BY record_no, id, version
QUALIFY version = max(version) OVER (PARTITION BY record_no)
