-- The files of unknown energy with a monthly form that has January where the gas variant does.
SELECT id
FROM file_registry
WHERE energy = 'Unknown' AND id IN (
    SELECT file_id FROM {{staged_sheet_scan}}
    WHERE text_value = 'Jänner' AND (sheet_name, address) IN (('MM_Bil', 'C9'), ('MM_Wechsel', 'E9'))
)
