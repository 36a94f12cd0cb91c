-- The cell of every layout key and month.
SELECT sheet_name, energy_variant, k::VARCHAR AS key_data, m::VARCHAR AS monat,
       (first_row + k - first_key)::INTEGER AS row_no,
       (first_col + m - 1)::INTEGER AS col_no,
       if(col_no > 26, chr(64 + (col_no - 1) // 26), '') || chr(65 + (col_no - 1) % 26) || row_no AS address
FROM (
    SELECT *, unnest(range(1, 13)) AS m
    FROM (SELECT *, unnest(range(first_key, last_key + 1)) AS k FROM form_layouts)
)
