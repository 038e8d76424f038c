SELECT zone_id, ts::DATE AS d, count(*) AS row_count, count(*) FILTER (sample_interval > 1) AS sampled_rows,
    count(DISTINCT ts) FILTER (sample_interval > 1) AS sampled_hours, sum(count)::BIGINT AS hits,
    sum(est_requests)::BIGINT AS requests,
    coalesce(sum(est_requests) FILTER (sample_interval > 1), 0)::BIGINT AS sampled_requests,
    max(sample_interval) AS max_interval, requests / nullif(hits, 0) AS effective_interval
FROM requests_hourly
GROUP BY zone_id, d
