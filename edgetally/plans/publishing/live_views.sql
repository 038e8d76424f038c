-- uses: collect_archive
WITH staged AS (
    SELECT 'published' AS stage, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS clock, * FROM requests_hourly
    UNION ALL SELECT 'collected', TIMESTAMPTZ '2024-01-31 00:00:00+00', * FROM collect_archive
    UNION ALL SELECT 'week_later', TIMESTAMPTZ '2024-02-07 00:00:00+00', * FROM collect_archive
),
classified AS (
    SELECT *, ts > clock - INTERVAL 30 DAYS AS is_recent, status IN (200, 304) AS is_served,
        CASE
            WHEN starts_with(path, '/blog/') THEN 'blog'
            WHEN list_contains(
                ['', '/', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt', '/favicon.ico',
                 '/manifest.json', '/404.html', '/search.html'],
                path
            ) OR regexp_matches(path, '^/(assets/|categories/|tags/|archive|about)') THEN 'site'
            ELSE 'spam'
        END AS category
    FROM staged
),
view_rows AS (
    SELECT stage, unnest(['requests_hourly', 'v_classified']) AS name, zone_id, est_requests AS requests FROM classified
    UNION ALL
    SELECT stage, 'v_by_category_hourly', zone_id, sum(est_requests)
    FROM classified GROUP BY stage, zone_id, ts, category
    UNION ALL
    SELECT stage, 'v_daily_split', zone_id, sum(est_requests) FROM classified GROUP BY stage, zone_id, ts::DATE
    UNION ALL
    SELECT stage, 'v_top_blog_30d', zone_id, sum(est_requests)
    FROM classified WHERE is_recent AND is_served AND category = 'blog' GROUP BY stage, zone_id, path
    UNION ALL
    SELECT stage, 'v_country_30d', zone_id, sum(est_requests)
    FROM classified WHERE is_recent AND is_served AND category <> 'spam' GROUP BY stage, zone_id, country
    UNION ALL
    SELECT stage, 'v_top_spam_30d', zone_id, sum(est_requests)
    FROM classified WHERE is_recent AND category = 'spam' GROUP BY stage, zone_id, path, status
),
shown AS (
    SELECT * FROM view_rows
    QUALIFY NOT starts_with(name, 'v_top_')
        OR row_number() OVER (PARTITION BY stage, name, zone_id ORDER BY requests DESC) <= 50
)
SELECT stage, name, zone_id, count(*) AS row_count, sum(requests)::BIGINT AS requests FROM shown GROUP BY ALL
