-- The column headed January against the one that the layout reads.
SELECT staged_id, file_id, sheet_name, energy, first_col AS layout_col, heading_col,
       CASE WHEN heading_col IS NULL THEN 'no_heading' WHEN heading_col = first_col THEN 'ok' ELSE 'shifted' END AS verdict
FROM {{registered_sound_sheets}}
JOIN (SELECT DISTINCT sheet_name, energy_variant, first_col FROM form_layouts) USING (sheet_name, energy_variant)
LEFT JOIN (
    SELECT staged_id, min(col_no) AS heading_col
    FROM {{staged_sheet_scan}}
    WHERE row_no = 9 AND lower(trim(text_value, ' ')) IN ('jänner', 'januar')
    GROUP BY staged_id
) USING (staged_id)
