-- The default category of every path in the archive or the log.
SELECT path,
    CASE
        WHEN starts_with(path, '/blog/') THEN 'blog'
        WHEN list_contains(
            ['', '/', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt', '/favicon.ico',
             '/manifest.json', '/404.html', '/search.html'],
            path
        ) OR regexp_matches(path, '^/(assets/|categories/|tags/|archive|about)') THEN 'site'
        ELSE 'spam'
    END AS category
FROM (SELECT path FROM requests_hourly UNION SELECT coalesce(path, '') FROM request_log)
