-- uses: daily_trend
WITH judged AS (
    SELECT zone_id, category, d, requests, median(requests) OVER earlier AS baseline
    FROM daily_trend
    WINDOW earlier AS (PARTITION BY zone_id, category ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 28
),
paths AS (SELECT zone_id, category, ts::DATE AS d, path, sum(est_requests) AS reads FROM classify GROUP BY ALL)
SELECT judged.*, first(path ORDER BY reads DESC, path) AS top_path, max(reads)::BIGINT AS top_requests
FROM judged JOIN paths USING (zone_id, category, d)
WHERE requests >= 50 AND requests > 5 * baseline
GROUP BY ALL
