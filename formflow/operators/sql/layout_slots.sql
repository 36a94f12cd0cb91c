-- Every layout cell of the registered monthly forms. Absent cells have a null value_type.
SELECT s.* EXCLUDE (json_data), l.key_data, l.monat, l.row_no, l.col_no, l.address,
       c.value_type, c.text_value, c.value_data
FROM {{registered_sound_sheets}} s
JOIN {{expand_layout}} l USING (sheet_name, energy_variant)
LEFT JOIN {{cells_as_numbers}} c ON c.staged_id = s.staged_id AND c.address = l.address
