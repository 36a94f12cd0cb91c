-- Dense balance facts.
SELECT staged_id, file_id AS file_data_id, '2024' AS jahr, monat, key_data, value_data
FROM {{layout_slots}}
WHERE sheet_name = 'MM_Bil'
