-- The balance labels that differ from the usual ones.
WITH labels AS (SELECT staged_id, row_no, text_value FROM {{staged_sheet_scan}} WHERE col_no = 1 AND value_type = 'string'),
found AS (
    SELECT staged_id, key_data, energy, labels.text_value AS found_label
    FROM {{layout_slots}} LEFT JOIN labels USING (staged_id, row_no)
    WHERE sheet_name = 'MM_Bil' AND monat = '1' AND energy IN ('Gas', 'Strom')
),
usual AS (
    SELECT energy, key_data, found_label AS usual_label
    FROM found
    WHERE found_label IS NOT NULL
    GROUP BY energy, key_data, found_label
    QUALIFY row_number() OVER (PARTITION BY energy, key_data ORDER BY count(*) DESC, found_label) = 1
)
SELECT f.staged_id, key_data, energy, found_label, usual_label, min(row_no) AS usual_label_row
FROM found f
JOIN usual USING (energy, key_data)
LEFT JOIN labels l ON l.staged_id = f.staged_id AND l.text_value = usual_label
WHERE found_label IS DISTINCT FROM usual_label
GROUP BY ALL
