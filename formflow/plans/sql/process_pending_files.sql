-- The status and fact rows of each pending file.
SELECT file_id, if(loads, 'Success', 'Failed') AS file_events, if(loads, balance, 0) AS balance_rows,
       if(loads, switching, 0) AS switching_rows, if(loads, grid_level, 0) AS grid_rows
FROM (SELECT *, status IS NOT NULL AND NOT damaged AS loads FROM {{workbook_inspections}})
WHERE status IS NULL OR status = 'Processing'
