-- Row 11 of each gas balance, month by month.
SELECT staged_id, s.file_id, month_no,
       ['Jänner', 'Februar', 'März', 'April', 'Mai', 'Juni',
        'Juli', 'August', 'September', 'Oktober', 'November', 'Dezember'][month_no] AS month_name,
       address, value_data
FROM (
    SELECT staged_id, file_id, m::INTEGER AS month_no, chr(66 + month_no) || '11' AS address
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM {{registered_sound_sheets}})
    WHERE sheet_name = 'MM_Bil' AND energy = 'Gas'
) s
LEFT JOIN {{cells_as_numbers}} USING (staged_id, address)
