-- The numbers outside the layout and its totals.
SELECT staged_id, s.file_id, s.sheet_name, address, number_value, january IS NOT NULL AS in_layout_row
FROM {{registered_sound_sheets}} s
JOIN {{staged_sheet_scan}} c USING (staged_id)
LEFT JOIN (SELECT sheet_name, energy_variant, row_no, col_no AS january FROM {{expand_layout}} WHERE monat = '1') l
    ON l.sheet_name = s.sheet_name AND l.energy_variant = s.energy_variant AND l.row_no = c.row_no
WHERE s.sheet_name IN ('MM_Bil', 'MM_Wechsel') AND value_type = 'number'
  AND (january IS NULL OR col_no NOT BETWEEN january AND january + 12)
