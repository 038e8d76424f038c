-- uses: category_hourly, daily_split, top_blog_30d, countries_30d, top_spam_30d
SELECT name, row_count, coalesce(requests, 0)::BIGINT AS requests
FROM (
    SELECT 'requests_hourly' AS name, count(*) AS row_count, sum(est_requests) AS requests FROM requests_hourly
    UNION ALL SELECT 'v_classified', count(*), sum(est_requests) FROM classify
    UNION ALL SELECT 'v_by_category_hourly', count(*), sum(requests) FROM category_hourly
    UNION ALL SELECT 'v_daily_split', count(*), sum(total) FROM daily_split
    UNION ALL SELECT 'v_top_blog_30d', count(*), sum(requests) FROM top_blog_30d
    UNION ALL SELECT 'v_country_30d', count(*), sum(requests) FROM countries_30d
    UNION ALL SELECT 'v_top_spam_30d', count(*), sum(requests) FROM top_spam_30d
)
