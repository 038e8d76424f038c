-- uses: classify
SELECT path, min(ts) AS first_seen, first(zone_id ORDER BY ts, zone_id) AS first_zone_id,
    count(DISTINCT zone_id) AS zones, sum(est_requests)::BIGINT AS requests
FROM classify
WHERE category = 'spam'
GROUP BY path
HAVING first_seen > TIMESTAMPTZ '2024-01-24 00:00:00+00'
