-- Every stay against every file of its name.
WITH stays AS (
    SELECT file_path, first_seen, (SELECT min(polled_at) FROM inbox_listings WHERE polled_at > last_seen) AS gone_at
    FROM {{inbox_stays}}
),
files AS (
    SELECT r.id, file_name, file_events, min(time_created) AS staged_at
    FROM file_registry r JOIN staged_sheets s ON s.file_id = r.id
    GROUP BY ALL
)
SELECT file_path, first_seen, gone_at, count(id) AS match_count, first(id ORDER BY staged_at, id) AS file_id,
       (epoch_us(min(staged_at)) - epoch_us(first_seen)) // 1000000 AS wait_seconds,
       coalesce(first(file_events ORDER BY staged_at, id), if(gone_at IS NULL, 'waiting', 'vanished')) AS fate
FROM stays
LEFT JOIN files ON file_name = split_part(file_path, '/', -1)
    AND staged_at >= first_seen AND staged_at < coalesce(gone_at, 'infinity')
GROUP BY file_path, first_seen, gone_at
