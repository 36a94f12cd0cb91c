-- The registry rows that share each inbox object's hash.
SELECT file_path, sha256(content) AS hash, count(id) > 0 AS seen,
       count(*) FILTER (file_events = 'Success') > 0 AS loaded,
       count(id) AS attempts, max(id) AS last_file_id, arg_max(file_events, id) AS last_status
FROM inbox_objects
LEFT JOIN file_registry r ON r.hash = sha256(content)
GROUP BY 1, 2
