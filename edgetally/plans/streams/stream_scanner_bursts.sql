-- uses: unique_requests
WITH counted AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY zone_id, country ORDER BY ts) + INTERVAL 5 MINUTES AS after_gap
    FROM unique_requests
    WHERE category = 'spam' AND received_at < ts + INTERVAL 3 HOURS
)
SELECT zone_id, country, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hits, count(DISTINCT path) AS paths
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY zone_id, country ORDER BY ts) AS burst FROM counted)
GROUP BY zone_id, country, burst
HAVING hits >= 10 AND last_ts + INTERVAL 185 MINUTES < (SELECT max(ts) FROM counted)
