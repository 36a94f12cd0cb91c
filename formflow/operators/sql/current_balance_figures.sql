-- The balance value that counts for each operator, year, month and key.
SELECT split_part(file_name, '_', 1) AS operator_code, jahr, monat, key_data, file_data_id, value_data
FROM balance_history
JOIN file_registry ON id = file_data_id
WHERE file_events = 'Success' AND jahr IS NOT NULL AND isfinite(value_data)
QUALIFY row_number() OVER (
    PARTITION BY operator_code, jahr, monat, key_data ORDER BY file_data_id DESC, value_data DESC
) = 1
