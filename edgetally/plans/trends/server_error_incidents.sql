-- uses: classify
WITH failing AS (
    SELECT zone_id, ts, sum(est_requests) AS requests, sum(est_requests) FILTER (status // 100 = 5) AS errors
    FROM classify
    WHERE category <> 'spam'
    GROUP BY ALL
    HAVING errors > 0 AND 4 * errors >= requests
),
starts AS (SELECT zone_id, ts FROM failing EXCEPT SELECT zone_id, ts + INTERVAL 1 HOUR FROM failing)
SELECT zone_id, starts.ts AS since, max(failing.ts) + INTERVAL 1 HOUR AS until,
    sum(requests)::BIGINT AS requests, sum(errors)::BIGINT AS errors
FROM failing ASOF JOIN starts USING (zone_id, ts)
GROUP BY ALL
