-- A quotient of 1 or more is a whole multiple of 2^-52, so scaling by 2^52 exposes its exact binary value.
-- uses: summary, health
WITH figures AS (
    SELECT zone_id, period,
        coalesce(max(requests) FILTER (category = 'blog'), 0) AS blog_requests,
        coalesce(max(requests) FILTER (category = 'site'), 0) AS site_requests,
        coalesce(max(pct) FILTER (category = 'spam'), 0) AS spam_pct
    FROM (SELECT zone_id, unnest((SELECT list(period) FROM periods)) AS period FROM health)
    LEFT JOIN summary USING (zone_id, period)
    GROUP BY ALL
),
labels AS (
    SELECT number,
        (((number / if(number < 1000000, 1000, 1000000) * 2 ** 52)::HUGEINT * 10 + (1::HUGEINT << 51)) >> 52)
            AS tenths,
        if(number < 1000, number::VARCHAR, concat(tenths // 10, '.', tenths % 10, if(number < 1000000, 'k', 'M')))
            AS label
    FROM (SELECT DISTINCT unnest([blog_requests, site_requests]) AS number FROM figures)
)
SELECT figures.*, blog.label AS blog_label, site.label AS site_label,
    regexp_replace(spam_pct::VARCHAR, '\.0$', '') || '%' AS spam_label
FROM figures
JOIN labels AS blog ON blog.number = blog_requests
JOIN labels AS site ON site.number = site_requests
