-- The published balance rows per file and year.
SELECT file_data_id, jahr, count(*) AS row_count, count(published) AS value_count,
       min(published) AS min_value, max(published) AS max_value
FROM (SELECT *, if(isfinite(value_data), value_data, NULL) AS published FROM balance_history)
WHERE file_data_id IN (SELECT id FROM file_registry WHERE file_events = 'Success')
GROUP BY ALL
