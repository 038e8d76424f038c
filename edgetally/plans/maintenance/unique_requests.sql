-- Each logged request once, with its hour, weight and category.
-- uses: path_categories
SELECT *, date_trunc('hour', ts) AS hour_start, coalesce(nullif(sample_interval, 0), 1) AS weight
FROM (SELECT DISTINCT * REPLACE (coalesce(path, '') AS path, coalesce(country, '') AS country) FROM request_log)
JOIN path_categories USING (path)
