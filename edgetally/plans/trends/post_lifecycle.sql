-- uses: post_reads
WITH reads AS (
    SELECT *, min(ts) OVER post AS began, sum(est_requests) OVER post AS total,
        sum(est_requests) OVER (post ORDER BY ts) AS so_far,
        sum(est_requests) OVER (PARTITION BY zone_id, path, ts::DATE) AS that_day
    FROM post_reads
    WINDOW post AS (PARTITION BY zone_id, path)
)
SELECT zone_id, path, min(ts) AS first_seen, max(ts) AS last_seen, sum(est_requests)::BIGINT AS requests,
    sum(est_requests) FILTER (ts < began + INTERVAL 168 HOURS)::BIGINT AS first_week_requests,
    min(ts) FILTER (so_far >= total / 2) AS half_at, first(ts::DATE ORDER BY that_day DESC, ts) AS peak_day,
    max(that_day)::BIGINT AS peak_requests
FROM reads
GROUP BY zone_id, path
