-- The staged rows that have a sheet name and one JSON object as their payload.
SELECT id AS staged_id, file_id, sheet_name, json_data
FROM staged_sheets
WHERE sheet_name IS NOT NULL AND CASE WHEN json_valid(json_data) THEN json_type(json_data) = 'OBJECT' END
