-- The current balance after merging the staged sheets into the history.
WITH titles AS (
    SELECT staged_id, [run FOR run IN regexp_extract_all(text_value, '[0-9]+') IF len(run) = 4][1] AS title_year
    FROM {{staged_sheet_scan}}
    WHERE address = 'A6'
),
candidates AS (
    SELECT *, false AS is_update FROM {{current_balance_figures}}
    UNION ALL
    SELECT split_part(file_name, '_', 1), coalesce(title_year, '2024'), monat, key_data, file_id, value_data, true
    FROM {{layout_slots}} LEFT JOIN titles USING (staged_id)
    WHERE sheet_name = 'MM_Bil' AND file_events <> 'Failed' AND isfinite(value_data)
)
SELECT * EXCLUDE (is_update),
       CASE WHEN NOT is_update THEN 'kept' WHEN bool_and(is_update) OVER figure THEN 'inserted' ELSE 'updated' END
           AS change_type
FROM candidates
WINDOW figure AS (PARTITION BY operator_code, jahr, monat, key_data)
QUALIFY row_number() OVER (figure ORDER BY file_data_id DESC, is_update DESC, value_data DESC) = 1
