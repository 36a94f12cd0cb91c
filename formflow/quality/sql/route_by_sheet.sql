-- The transform of each staged row, and the form that an unrouted name nearly matches.
SELECT id AS staged_id, file_id, sheet_name,
       CASE WHEN sheet_name IS NULL THEN 'csv'
            WHEN sheet_name = 'MM_Bil' THEN 'balance'
            WHEN sheet_name = 'MM_Wechsel' THEN 'switching'
            WHEN sheet_name = 'Mengen für NV und Blindstrom' THEN 'grid_level'
            ELSE 'unrouted' END AS route,
       CASE WHEN route <> 'unrouted' THEN NULL
            WHEN starts_with(loose, 'mm_bil') THEN 'balance'
            WHEN starts_with(loose, 'mm_wechsel') THEN 'switching'
            WHEN starts_with(loose, 'mengen für nv und blindstrom') THEN 'grid_level' END AS near_miss
FROM (SELECT *, ltrim(lower(nfc_normalize(sheet_name)), ' ') AS loose FROM staged_sheets)
