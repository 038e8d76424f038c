-- uses: recent_facts
SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY sum(est_requests) DESC, path)::INT AS rank,
    path, sum(est_requests)::BIGINT AS requests
FROM recent_facts
WHERE category = 'blog' AND status IN (200, 304)
GROUP BY zone_id, path
QUALIFY rank <= 50
