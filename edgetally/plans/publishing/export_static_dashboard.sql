-- uses: summary, traffic, top_blog, top_countries, health
WITH choices AS (
    SELECT *, unnest(CASE period
        WHEN 'day' THEN ['hour', 'day'] WHEN 'week' THEN ['hour', 'day', 'month'] ELSE ['day', 'month']
    END) AS granularity
    FROM (SELECT zone_id, "rows", unnest((SELECT list(period) FROM periods)) AS period FROM health)
),
shares AS (SELECT zone_id, period, count(*) AS n, sum(requests) AS requests FROM summary GROUP BY ALL),
points AS (SELECT zone_id, period, granularity, count(*) AS n FROM traffic GROUP BY ALL),
posts AS (SELECT zone_id, period, count(*) AS n, arg_min(path, rank) AS leader FROM top_blog GROUP BY ALL),
countries AS (
    SELECT zone_id, period, count(*) AS n, arg_min(country, rank) AS leader FROM top_countries GROUP BY ALL
)
SELECT zone_id, period, granularity,
    coalesce(shares.n, 0)::INT AS summary_rows, coalesce(points.n, 0)::INT AS traffic_rows,
    coalesce(posts.n, 0)::INT AS blog_rows, coalesce(countries.n, 0)::INT AS country_rows,
    coalesce(requests, 0)::BIGINT AS requests, posts.leader AS top_path, countries.leader AS top_country,
    "rows" AS archive_rows
FROM choices
LEFT JOIN shares USING (zone_id, period)
LEFT JOIN points USING (zone_id, period, granularity)
LEFT JOIN posts USING (zone_id, period)
LEFT JOIN countries USING (zone_id, period)
