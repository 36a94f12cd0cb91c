-- What another run makes of each Failed file.
SELECT id AS file_id, outcome, if(outcome = 'loaded', 'Success', 'Failed') AS file_events,
       if(outcome = 'loaded', balance + switching + grid_level, 0) AS fact_rows
FROM (
    SELECT id, balance, switching, grid_level,
           CASE WHEN hash IN (SELECT hash FROM file_registry WHERE file_events = 'Success') THEN 'superseded'
                WHEN file_id IS NULL THEN 'no_data'
                WHEN damaged THEN 'failed_again'
                ELSE 'loaded' END AS outcome
    FROM file_registry
    LEFT JOIN {{workbook_inspections}} ON file_id = id
    WHERE file_events = 'Failed'
)
