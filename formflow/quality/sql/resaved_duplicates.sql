-- The files whose set of cells equals that of an earlier file, compared in full and not by a hash.
WITH files AS (
    SELECT s.file_id, hash
    FROM staged_sheets s
    JOIN file_registry r ON r.id = s.file_id
    LEFT JOIN {{sound_sheets}} sound ON sound.staged_id = s.id
    WHERE s.sheet_name IS NOT NULL
    GROUP BY ALL
    HAVING count(*) = count(sound.staged_id)
),
contents AS (
    SELECT file_id, list_sort(list(DISTINCT (sheet_name, address, value_type, number_value, text_value))) AS content
    FROM {{staged_sheet_scan}}
    GROUP BY file_id
)
SELECT file_id, min(file_id) OVER same AS original_id, count(*) OVER same AS group_size,
       hash = arg_min(hash, file_id) OVER same AS same_hash
FROM files LEFT JOIN contents USING (file_id)
WINDOW same AS (PARTITION BY content)
QUALIFY file_id > original_id
