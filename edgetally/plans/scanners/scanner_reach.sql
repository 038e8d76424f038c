-- uses: classify
SELECT path, sum(est_requests)::BIGINT AS requests, count(DISTINCT zone_id) AS zones,
    count(DISTINCT country) AS countries, count(DISTINCT ts::DATE) AS days, min(ts) AS first_seen,
    max(ts) AS last_seen, first(country ORDER BY country_requests DESC, country) AS top_country
FROM (
    SELECT *, sum(est_requests) OVER (PARTITION BY path, country) AS country_requests
    FROM classify
    WHERE category = 'spam'
)
GROUP BY path
