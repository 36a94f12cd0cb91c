-- The cells that differ from the previous file of the same name.
WITH cells AS {{staged_sheet_scan}},
pairs AS (
    SELECT *, lag(file_id) OVER history AS previous_file_id, lag(new_id) OVER history AS old_id
    FROM (SELECT file_id, file_name, sheet_name, max(staged_id) AS new_id FROM {{registered_sound_sheets}} GROUP BY ALL)
    WINDOW history AS (PARTITION BY file_name, sheet_name ORDER BY file_id)
    QUALIFY old_id IS NOT NULL
),
older AS (SELECT new_id, address, value_type, number_value, text_value FROM pairs JOIN cells ON staged_id = old_id),
newer AS (SELECT new_id, address, value_type, number_value, text_value FROM pairs JOIN cells ON staged_id = new_id)
SELECT file_id, sheet_name, address, previous_file_id,
       CASE WHEN o.value_type IS NULL THEN 'added' WHEN n.value_type IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       o.number_value AS old_number, n.number_value AS new_number, o.text_value AS old_text, n.text_value AS new_text
FROM older o
FULL JOIN newer n USING (new_id, address)
JOIN pairs USING (new_id)
WHERE (o.value_type, o.number_value, o.text_value) IS DISTINCT FROM (n.value_type, n.number_value, n.text_value)
