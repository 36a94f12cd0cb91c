-- Each run of equal reports of a balance figure.
WITH reports AS (
    SELECT split_part(file_name, '_', 1) AS operator_code, jahr, monat, key_data, id, max(value_data) AS value_data
    FROM balance_history JOIN file_registry ON id = file_data_id
    WHERE file_events = 'Success' AND isfinite(value_data)
    GROUP BY ALL
),
changes AS (
    SELECT *, value_data IS DISTINCT FROM
              lag(value_data) OVER (PARTITION BY operator_code, jahr, monat, key_data ORDER BY id) AS changed
    FROM reports
),
numbered AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY operator_code, jahr, monat, key_data ORDER BY id))::INTEGER
              AS version_no
    FROM changes
)
SELECT operator_code, jahr, monat, key_data, version_no, value_data, min(id) AS from_file_id,
       lead(min(id)) OVER (PARTITION BY operator_code, jahr, monat, key_data ORDER BY version_no) AS to_file_id,
       count(*) AS report_count
FROM numbered
GROUP BY operator_code, jahr, monat, key_data, version_no, value_data
