-- The strict verdict on each pending file.
SELECT file_id, if(reason IS NULL, 'Success', 'Failed') AS file_events, reason,
       if(reason = 'bad_value', bad_cells, 0) AS bad_values,
       if(reason IS NULL, balance + switching + grid_level, 0) AS fact_rows
FROM (
    SELECT *, CASE WHEN status IS NULL THEN 'unregistered'
                   WHEN damaged THEN 'damaged_sheet'
                   WHEN energy = 'Unknown' AND monthly THEN 'unknown_energy'
                   WHEN bad_cells > 0 THEN 'bad_value' END AS reason
    FROM {{workbook_inspections}}
)
WHERE status IS NULL OR status = 'Processing'
