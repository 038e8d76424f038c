-- uses: unique_requests
SELECT zone_id, hour_start AS ts, path, country, status, count(*) AS count, avg(weight) AS sample_interval,
    round_even(fsum(weight), 0)::BIGINT AS est_requests, coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM unique_requests
WHERE status IS NOT NULL AND hour_start < TIMESTAMPTZ '2024-01-31 00:00:00+00'
GROUP BY ALL
