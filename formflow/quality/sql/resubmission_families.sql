-- The files that chains of equal names and hashes connect.
WITH RECURSIVE links AS (
    SELECT a.id AS here, b.id AS there FROM file_registry a JOIN file_registry b USING (file_name)
    UNION SELECT a.id, b.id FROM file_registry a JOIN file_registry b USING (hash)
),
reach (id, origin) AS (
    SELECT min(id), min(id) FROM file_registry GROUP BY file_name
    UNION SELECT there, origin FROM reach JOIN links ON here = id
)
SELECT id AS file_id, family_id, count(*) OVER same AS family_size, count(DISTINCT hash) OVER same AS content_count,
       max(id) FILTER (file_events = 'Success') OVER same AS latest_success_id
FROM file_registry JOIN (SELECT id, min(origin) AS family_id FROM reach GROUP BY id) USING (id)
WINDOW same AS (PARTITION BY family_id)
