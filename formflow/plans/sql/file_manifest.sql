-- Each registered workbook's sheet names in tab order.
SELECT file_id, file_name, count(*)::INTEGER AS sheet_count,
       string_agg(sheet_name, '/' ORDER BY first_id) AS sheet_names
FROM (SELECT file_id, sheet_name, min(id) AS first_id FROM staged_sheets WHERE sheet_name IS NOT NULL GROUP BY ALL)
JOIN file_registry ON id = file_id
GROUP BY ALL
