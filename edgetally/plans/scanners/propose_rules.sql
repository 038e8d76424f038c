-- uses: classify
WITH paths AS (
    SELECT path, category AS old_category, count(DISTINCT zone_id) AS zones, sum(est_requests)::BIGINT AS requests,
        coalesce(sum(est_requests) FILTER (status IN (200, 304)), 0)::BIGINT AS served_requests,
        count(DISTINCT zone_id) FILTER (status = 404) AS missing_in
    FROM classify
    GROUP BY ALL
)
SELECT 'exact' AS match_kind, path AS pattern, if(old_category = 'spam', 'site', 'spam') AS category,
    old_category, zones, requests, served_requests
FROM paths
WHERE requests >= 10
    AND if(old_category = 'spam', 2 * served_requests > requests, served_requests = 0 AND missing_in >= 2)
