-- uses: classify
SELECT zone_id, ts, category, sum(est_requests)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes
FROM classify
GROUP BY ALL
