-- Fourteen records per grid level sheet. Numbers are cut from the payload to keep their spelling.
WITH sheets AS (SELECT * FROM {{registered_sound_sheets}} WHERE sheet_name = 'Mengen für NV und Blindstrom'),
texts AS (
    SELECT staged_id, row_no, col_no,
           coalesce(text_value, regexp_extract(json_data, '"' || address || '"\s*:\s*([^,}\s]+)', 1)) AS text
    FROM sheets JOIN {{staged_sheet_scan}} USING (staged_id)
),
levels AS (
    SELECT *, unnest([8, 9]) AS block FROM (SELECT staged_id, file_id, unnest(range(1, 8)) AS i FROM sheets)
)
SELECT l.staged_id, file_id, 'B.2.' || block || '.' || i AS ckey, i::VARCHAR AS ebene,
       max(text) FILTER (col_no = 4) AS ebene_titel,
       max(text) FILTER (col_no = if(block = 8, 5, 8)) AS endverbraucher_wv,
       max(text) FILTER (block = 8 AND col_no = 6) AS einspeiser,
       max(text) FILTER (block = 8 AND col_no = 7) AS pumpspeicher,
       NULL::VARCHAR AS kommentar
FROM levels l
LEFT JOIN texts t ON t.staged_id = l.staged_id AND row_no = i + if(block = 8, 2, 12)
GROUP BY l.staged_id, file_id, block, i
