-- What each accepted run saw in each hour that it covers.
-- uses: accepted_hours
SELECT zone_id, ts, run_seq, count(path) AS row_count, coalesce(sum(est_requests), 0)::BIGINT AS requests
FROM accepted_hours LEFT JOIN normalize_groups USING (zone_id, ts, run_seq)
GROUP BY ALL
