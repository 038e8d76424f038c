-- uses: unique_requests
SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY fsum(weight) DESC, path)::INT AS rank,
    path, fsum(weight) AS requests
FROM unique_requests
WHERE category = 'blog' AND status IN (200, 304)
GROUP BY zone_id, path
QUALIFY rank <= 15
