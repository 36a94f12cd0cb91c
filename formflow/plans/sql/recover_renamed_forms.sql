-- The first sound near miss per registered file and missing form, with the facts that a Success file gains.
WITH candidates AS (
    SELECT s.staged_id, s.file_id, s.sheet_name AS old_name, file_events, energy_variant,
           CASE near_miss WHEN 'balance' THEN 'MM_Bil' WHEN 'switching' THEN 'MM_Wechsel'
                          ELSE 'Mengen für NV und Blindstrom' END AS form
    FROM {{registered_sound_sheets}} s JOIN {{route_by_sheet}} USING (staged_id)
    WHERE near_miss IS NOT NULL
),
switching_cells AS (
    SELECT staged_id, energy_variant, count(*) AS present
    FROM {{staged_sheet_scan}} JOIN {{expand_layout}} l USING (address)
    WHERE l.sheet_name = 'MM_Wechsel'
    GROUP BY ALL
)
SELECT staged_id, file_id, old_name, form AS sheet_name,
       CASE WHEN file_events <> 'Success' THEN 0
            WHEN form = 'MM_Bil' THEN if(energy_variant = 'Gas', 120, 228)
            WHEN form = 'MM_Wechsel' THEN coalesce(present, 0)
            ELSE 14 END AS fact_rows
FROM candidates c LEFT JOIN switching_cells USING (staged_id, energy_variant)
WHERE NOT EXISTS (SELECT 1 FROM staged_sheets s WHERE s.file_id = c.file_id AND s.sheet_name = c.form)
QUALIFY staged_id = min(staged_id) OVER (PARTITION BY file_id, form)
