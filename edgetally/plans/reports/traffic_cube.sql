-- uses: classify
SELECT grouping(month, category, country, status)::INT AS level, month, category, country, status,
    sum(est_requests)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes, count(DISTINCT zone_id) AS zones
FROM (SELECT *, date_trunc('month', ts)::DATE AS month FROM classify)
GROUP BY CUBE (month, category, country, status)
HAVING count(*) > 0
