-- uses: reclassified_facts
SELECT rule_set, zone_id, category, count(DISTINCT path) AS paths, sum(est_requests)::BIGINT AS requests,
    (2000 * sum(est_requests) + total) // nullif(2 * total, 0) / 10 AS pct
FROM reclassified_facts
JOIN (SELECT zone_id, sum(est_requests) AS total FROM requests_hourly GROUP BY ALL) USING (zone_id)
GROUP BY rule_set, zone_id, category, total
