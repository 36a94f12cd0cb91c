-- The staged CSV files whose payload is an array of objects.
SELECT *
FROM (
    SELECT id AS staged_id, file_id,
           CASE WHEN NOT json_valid(json_data) THEN NULL
                WHEN json_type(json_data) = 'ARRAY' THEN json_extract(json_data, '$[*]') END AS records
    FROM staged_sheets
    WHERE sheet_name IS NULL
)
WHERE len([r FOR r IN records IF json_type(r) = 'OBJECT']) = len(records)
