-- Each listing belongs to the stay that began when its path was last new.
SELECT l.file_path, n.polled_at AS first_seen, max(l.polled_at) AS last_seen,
       count(DISTINCT l.polled_at) AS poll_count, count(DISTINCT etag) AS version_count,
       max(l.polled_at) = (SELECT max(polled_at) FROM inbox_listings) AS still_there
FROM inbox_listings l
ASOF JOIN {{new_paths}} n ON n.file_path = l.file_path AND l.polled_at >= n.polled_at
GROUP BY l.file_path, n.polled_at
