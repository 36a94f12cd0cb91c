-- The staged rows that a tab-separated export can hold.
SELECT id, file_id, nullif(sheet_name, '') AS sheet_name, time_created, nullif(json_data, '') AS json_data
FROM staged_sheets
WHERE NOT regexp_matches(concat(sheet_name, json_data), '[\t\r\n]')
