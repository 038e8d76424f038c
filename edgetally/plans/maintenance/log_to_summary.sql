-- uses: rollup_hourly
SELECT zone_id, category, sum(count)::BIGINT AS hits, sum(est_requests)::BIGINT AS requests,
    (2000 * sum(est_requests) + total) // nullif(2 * total, 0) / 10 AS pct
FROM (SELECT *, sum(est_requests) OVER (PARTITION BY zone_id) AS total FROM rollup_hourly)
JOIN path_categories USING (path)
GROUP BY zone_id, category, total
