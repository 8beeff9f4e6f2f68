-- uses: resolve_definitions, versioned_fields
-- Every record decoded at every version of its definition that it fits.
WITH cells AS (
    SELECT r.*, version, latest_version, field_no, field_name, field_type, width,
           regexp_extract_all(hex(payload[start + 1 : start + width]), '..') AS bytes
    FROM param_records r
    JOIN resolve_definitions USING (param)
    JOIN versioned_fields USING (def_name)
    WHERE octet_length(payload) = record_width
), numbers AS (
    SELECT *, ('0x0' || array_to_string(list_reverse(bytes[:4]), ''))::BIGINT AS n,
           n // 8388608 % 256 AS exponent, n % 8388608 AS fraction
    FROM cells
)
SELECT record_no, field_no, param, id, coalesce(row_name, '') AS row_name, field_name,
       CASE field_type
           WHEN 'uint' THEN n
           WHEN 'int' THEN if(2 * n >= 256 ** width, n - (256 ** width)::BIGINT, n)
       END AS int_value,
       CASE WHEN field_type = 'float' THEN if(n >= 2147483648, -1, 1) * CASE exponent
           WHEN 255 THEN if(fraction = 0, 'inf', 'nan')::DOUBLE
           WHEN 0 THEN fraction * pow(2, -149)
           ELSE (1 + fraction / 8388608) * pow(2, exponent - 127) END
       END AS float_value,
       CASE field_type
           WHEN 'bytes' THEN coalesce(array_to_string(bytes, ''), '')
           WHEN 'text' THEN try(decode(unhex(coalesce(array_to_string(
               bytes[:list_position(list_append(bytes, '00'), '00') - 1], ''), ''))))
       END AS text_value,
       version, latest_version
FROM numbers
