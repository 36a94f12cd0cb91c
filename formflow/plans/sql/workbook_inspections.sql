-- For each file with a named sheet: what is wrong with its forms, and the fact rows that they would give.
WITH slots AS (
    SELECT staged_id, count(*) AS layout_cells, count(value_type) AS present,
           count(value_type) FILTER (NOT coalesce(isfinite(value_data), false)) AS bad
    FROM {{layout_slots}}
    GROUP BY staged_id
)
SELECT s.file_id, r.file_events AS status, r.energy,
       bool_or(s.sheet_name IN ('MM_Bil', 'MM_Wechsel', 'Mengen für NV und Blindstrom')
               AND sound.staged_id IS NULL) AS damaged,
       bool_or(s.sheet_name IN ('MM_Bil', 'MM_Wechsel')) AS monthly,
       coalesce(sum(bad), 0)::BIGINT AS bad_cells,
       coalesce(sum(layout_cells) FILTER (s.sheet_name = 'MM_Bil'), 0)::BIGINT AS balance,
       coalesce(sum(present) FILTER (s.sheet_name = 'MM_Wechsel'), 0)::BIGINT AS switching,
       14 * count(*) FILTER (s.sheet_name = 'Mengen für NV und Blindstrom') AS grid_level
FROM staged_sheets s
LEFT JOIN file_registry r ON r.id = s.file_id
LEFT JOIN {{sound_sheets}} sound ON sound.staged_id = s.id
LEFT JOIN slots ON slots.staged_id = s.id
WHERE s.sheet_name IS NOT NULL
GROUP BY ALL
