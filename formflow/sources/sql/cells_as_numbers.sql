-- Every cell of the sound sheets, with what it reads as.
SELECT *,
       CASE value_type WHEN 'number' THEN number_value WHEN 'boolean' THEN (text_value = 'true')::DOUBLE
       ELSE try_cast(replace(regexp_extract(lower(text_value),
           '^[\s\v\x85\p{Z}]*([+-]?((\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?|nan|inf|infinity))[\s\v\x85\p{Z}]*$',
           1), '_', '') AS DOUBLE) END AS value_data
FROM {{staged_sheet_scan}}
