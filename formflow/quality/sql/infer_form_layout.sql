-- The usual place of January, and the rows that are filled below it.
WITH cells AS {{staged_sheet_scan}},
anchors AS (
    SELECT staged_id, sheet_name, energy, row_no AS heading_row, col_no AS first_col
    FROM cells JOIN file_registry ON id = file_id
    WHERE text_value = 'Jänner' AND energy IN ('Gas', 'Strom')
    QUALIFY row_number() OVER (PARTITION BY staged_id ORDER BY row_no, col_no) = 1
),
usual AS (
    SELECT sheet_name, energy, heading_row, first_col, count(*) AS sheet_count
    FROM anchors
    GROUP BY sheet_name, energy, heading_row, first_col
    QUALIFY row_number() OVER (PARTITION BY sheet_name, energy ORDER BY count(*) DESC, heading_row, first_col) = 1
)
SELECT sheet_name, energy, row_no, heading_row, first_col, sheet_count, count(DISTINCT staged_id) AS filled_sheets
FROM usual
JOIN anchors USING (sheet_name, energy, heading_row, first_col)
JOIN cells USING (staged_id, sheet_name)
WHERE value_type = 'number' AND row_no > heading_row AND col_no BETWEEN first_col AND first_col + 11
GROUP BY ALL
HAVING 10 * filled_sheets >= sheet_count
