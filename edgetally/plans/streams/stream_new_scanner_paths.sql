-- uses: unique_requests
SELECT path, min(ts) AS first_seen, first(zone_id ORDER BY ts, request_id) AS first_zone_id, count(*) AS hits
FROM unique_requests ANTI JOIN requests_hourly USING (path)
WHERE category = 'spam'
GROUP BY path
