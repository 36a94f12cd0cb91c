-- The head of each monthly form.
SELECT *, [run FOR run IN regexp_extract_all(title, '[0-9]+') IF len(run) = 4][1]::INTEGER AS title_year,
       coalesce(title_year <> 2024, false) AS year_differs
FROM (
    SELECT staged_id, s.file_id, s.sheet_name,
           max(text_value) FILTER (address = 'A4' AND value_type = 'string') AS registration,
           max(text_value) FILTER (address = 'A6' AND value_type = 'string') AS title,
           max(text_value) FILTER (address = 'B7' AND value_type = 'string') AS company
    FROM {{sound_sheets}} s LEFT JOIN {{staged_sheet_scan}} USING (staged_id)
    WHERE s.sheet_name IN ('MM_Bil', 'MM_Wechsel')
    GROUP BY ALL
)
