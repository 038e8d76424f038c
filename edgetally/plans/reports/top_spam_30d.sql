-- uses: recent_facts
SELECT zone_id,
    row_number() OVER (PARTITION BY zone_id ORDER BY sum(est_requests) DESC, path, status)::INT AS rank,
    path, status, sum(est_requests)::BIGINT AS requests
FROM recent_facts
WHERE category = 'spam'
GROUP BY zone_id, path, status
QUALIFY rank <= 50
