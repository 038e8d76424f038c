-- uses: collect_archive
SELECT zone_id, ts, path, country, status,
    CASE WHEN was.count IS NULL THEN 'insert' WHEN now.count IS NULL THEN 'delete' ELSE 'update' END AS change,
    was.est_requests AS old_requests, now.est_requests AS new_requests,
    was.bytes AS old_bytes, now.bytes AS new_bytes
FROM (FROM requests_hourly EXCEPT FROM collect_archive) AS was
FULL JOIN (FROM collect_archive EXCEPT FROM requests_hourly) AS now USING (zone_id, ts, path, country, status)
