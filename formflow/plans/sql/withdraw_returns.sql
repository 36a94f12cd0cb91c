-- The winning figures with and without the faulty files.
WITH facts AS (
    SELECT target, split_part(file_name, '_', 1) AS operator_code, jahr, monat, key_data, file_data_id, value_data,
           bool_or(NOT coalesce(isfinite(value_data), target = 'balance')) OVER (PARTITION BY file_data_id) AS faulty
    FROM (SELECT 'balance' AS target, * FROM balance_history UNION ALL SELECT 'switching', * FROM switching_history)
    JOIN file_registry ON id = file_data_id AND file_events = 'Success'
),
reported AS (SELECT * FROM facts WHERE jahr IS NOT NULL AND isfinite(value_data)),
winners AS (
    SELECT *
    FROM (SELECT false AS afterwards, * FROM reported UNION ALL SELECT true, * FROM reported WHERE NOT faulty)
    QUALIFY row_number() OVER (
        PARTITION BY afterwards, target, operator_code, jahr, monat, key_data ORDER BY file_data_id DESC, value_data DESC
    ) = 1
)
SELECT target, operator_code, jahr, monat, key_data, b.file_data_id AS withdrawn_file_id,
       b.value_data AS withdrawn_value, a.file_data_id, a.value_data
FROM (FROM winners WHERE faulty) b
LEFT JOIN (FROM winners WHERE afterwards) a USING (target, operator_code, jahr, monat, key_data)
