-- Every disagreement between registry, staging and facts.
WITH facts AS (
    SELECT file_data_id AS file_id, count(*) AS n FROM balance_history GROUP BY file_data_id, key_data, monat
    UNION ALL SELECT file_data_id, count(*) FROM switching_history GROUP BY file_data_id, key_data, monat
    UNION ALL SELECT file_id, count(*) FROM grid_level_history GROUP BY file_id, ckey
),
used AS (SELECT file_id FROM facts UNION SELECT file_id FROM staged_sheets)
SELECT file_id, 'unregistered' AS finding FROM used WHERE file_id NOT IN (SELECT id FROM file_registry)
UNION SELECT id, 'no_data' FROM file_registry WHERE id NOT IN (SELECT file_id FROM used)
UNION SELECT id, 'facts_without_success' FROM file_registry
      WHERE file_events <> 'Success' AND id IN (SELECT file_id FROM facts)
UNION SELECT file_id, 'staged_twice' FROM staged_sheets GROUP BY file_id, sheet_name HAVING count(*) > 1
UNION SELECT file_id, 'facts_repeated' FROM facts WHERE n > 1
UNION SELECT id, 'content_loaded_twice' FROM file_registry
      WHERE file_events = 'Success' QUALIFY id > min(id) OVER (PARTITION BY hash)
