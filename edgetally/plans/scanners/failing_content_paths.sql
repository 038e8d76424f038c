-- uses: recent_facts
SELECT zone_id, path, category, sum(est_requests) FILTER (status = 404)::BIGINT AS not_found, last_served
FROM recent_facts
LEFT JOIN (
    SELECT zone_id, path, max(ts) AS last_served FROM requests_hourly WHERE status IN (200, 304) GROUP BY ALL
) USING (zone_id, path)
WHERE category <> 'spam'
GROUP BY zone_id, path, category, last_served
HAVING bool_or(status = 404) AND NOT bool_or(status IN (200, 304))
