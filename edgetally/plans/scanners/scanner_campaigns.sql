-- By brute force: counts every pair in every visit, then follows the links.
-- uses: classify
WITH RECURSIVE visits AS (SELECT DISTINCT path, zone_id, ts, country FROM classify WHERE category = 'spam'),
sizes AS (SELECT path, count(*) AS visits FROM visits GROUP BY path),
links AS (
    SELECT pair.path, other
    FROM (
        SELECT a.path, b.path AS other, count(*) AS shared
        FROM visits AS a JOIN visits AS b USING (zone_id, ts, country)
        WHERE a.path <> b.path
        GROUP BY ALL
    ) AS pair
    JOIN sizes AS a ON a.path = pair.path
    JOIN sizes AS b ON b.path = pair.other
    WHERE shared >= 3 AND 4 * shared >= a.visits + b.visits - shared
),
reachable(path, other) AS (
    SELECT path, path FROM links
    UNION SELECT reachable.path, links.other FROM reachable JOIN links ON links.path = reachable.other
)
SELECT path, campaign, count(*) OVER (PARTITION BY campaign) AS campaign_paths,
    sum(requests) OVER (PARTITION BY campaign)::BIGINT AS campaign_requests, sizes.visits
FROM (SELECT path, min(other) AS campaign FROM reachable GROUP BY path)
JOIN sizes USING (path)
JOIN (SELECT path, sum(est_requests) AS requests FROM requests_hourly GROUP BY path) USING (path)
