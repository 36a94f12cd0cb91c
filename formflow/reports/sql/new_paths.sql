-- The paths that a poll lists and the one before does not.
SELECT DISTINCT polled_at, file_path, previous_poll
FROM inbox_listings l
JOIN (
    SELECT polled_at, lag(polled_at) OVER (ORDER BY polled_at) AS previous_poll FROM inbox_listings GROUP BY polled_at
) USING (polled_at)
WHERE NOT EXISTS (SELECT 1 FROM inbox_listings b WHERE b.polled_at = previous_poll AND b.file_path = l.file_path)
