-- Every cell of the sound sheets.
SELECT staged_id, file_id, sheet_name, address,
       regexp_extract(address, '[0-9]+')::INTEGER AS row_no,
       list_sum([(ascii(letters[-i]) - 64) * 26 ** (i - 1) FOR i IN range(1, len(letters) + 1)])::INTEGER AS col_no,
       value_type,
       if(value_type = 'number', try_cast(raw AS DOUBLE), NULL) AS number_value,
       if(value_type = 'number', NULL, raw) AS text_value
FROM (
    SELECT *, regexp_extract(address, '[A-Z]+') AS letters, cell ->> '$' AS raw,
           CASE json_type(cell) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS value_type
    FROM (
        SELECT staged_id, file_id, sheet_name,
               unnest(json_keys(json_data)) AS address, unnest(json_extract(json_data, '$.*')) AS cell
        FROM {{sound_sheets}}
    )
)
