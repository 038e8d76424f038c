-- uses: merge_hourly_totals
SELECT zone_id, ts::DATE AS d, count(*) AS hours, count(*) - count(estimate) AS missing_hours,
    sum(requests)::BIGINT AS exact_requests, coalesce(sum(estimate), 0)::BIGINT AS est_requests,
    sum(abs(requests - coalesce(estimate, 0)))::BIGINT AS abs_error,
    est_requests / nullif(exact_requests, 0) AS ratio
FROM merge_hourly_totals
LEFT JOIN (SELECT zone_id, ts, sum(est_requests) AS estimate FROM requests_hourly GROUP BY ALL) USING (zone_id, ts)
WHERE requests IS NOT NULL
GROUP BY zone_id, d
