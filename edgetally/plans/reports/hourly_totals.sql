SELECT zone_id, ts, 'total' AS breakdown, '' AS item, sum(est_requests)::BIGINT AS requests,
    sum(bytes)::BIGINT AS bytes
FROM requests_hourly GROUP BY zone_id, ts
UNION ALL
SELECT zone_id, ts, 'country', country, sum(est_requests)::BIGINT, NULL
FROM requests_hourly GROUP BY zone_id, ts, country
UNION ALL
SELECT zone_id, ts, 'status', status::VARCHAR, sum(est_requests)::BIGINT, NULL
FROM requests_hourly GROUP BY zone_id, ts, status
