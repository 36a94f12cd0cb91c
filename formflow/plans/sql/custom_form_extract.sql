-- Dense outage facts, dated by the file name.
SELECT s.staged_id, s.file_id AS file_data_id,
       coalesce(nullif(regexp_extract(file_name, '_([0-9]{4})_', 1), ''), '2024') AS jahr,
       (slot % 12 + 1)::VARCHAR AS monat, (5001 + slot // 12)::VARCHAR AS key_data, value_data
FROM (SELECT *, unnest(range(48)) AS slot FROM {{registered_sound_sheets}} WHERE sheet_name = 'MM_Ausfall') s
LEFT JOIN {{cells_as_numbers}} c ON c.staged_id = s.staged_id AND row_no = 6 + slot // 12 AND col_no = 23 + slot % 12
