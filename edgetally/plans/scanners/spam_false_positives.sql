-- uses: recent_facts
SELECT zone_id, path, sum(est_requests)::BIGINT AS requests,
    sum(est_requests) FILTER (status IN (200, 304))::BIGINT AS served_requests,
    max(ts) FILTER (status IN (200, 304)) AS last_served
FROM recent_facts
WHERE category = 'spam'
GROUP BY zone_id, path
HAVING served_requests > requests / 2
