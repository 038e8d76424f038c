-- uses: unique_requests
WITH counted AS (FROM unique_requests WHERE status IS NOT NULL AND received_at < hour_start + INTERVAL 4 HOURS)
SELECT zone_id, hour_start AS ts, path, country, status, count(*) AS count, avg(weight) AS sample_interval,
    round_even(fsum(weight), 0)::BIGINT AS est_requests, coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM counted
WHERE hour_start + INTERVAL 4 HOURS <= (SELECT max(ts) FROM counted)
GROUP BY ALL
