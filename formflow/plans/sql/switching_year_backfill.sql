-- The switching rows per file and year once every row has a year.
SELECT file_data_id,
       coalesce(h.jahr, nullif(regexp_extract(file_name, '_([0-9]{4})_', 1), ''), '2024') AS jahr,
       count(*) AS row_count, count(*) - count(h.jahr) AS repaired_rows
FROM switching_history h
LEFT JOIN file_registry ON id = file_data_id
GROUP BY 1, 2
