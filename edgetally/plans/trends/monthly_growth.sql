-- uses: classify
WITH months AS (
    SELECT zone_id, category, date_trunc('month', ts)::DATE AS month, sum(est_requests)::BIGINT AS requests
    FROM classify
    GROUP BY ALL
)
SELECT now.*,
    max(earlier.requests) FILTER (earlier.month + INTERVAL 1 MONTH = now.month) AS prev_month,
    max(earlier.requests) FILTER (earlier.month + INTERVAL 12 MONTHS = now.month) AS prev_year,
    (now.requests - prev_month) / nullif(prev_month, 0) AS month_growth,
    (now.requests - prev_year) / nullif(prev_year, 0) AS year_growth
FROM months AS now JOIN months AS earlier USING (zone_id, category)
GROUP BY now.zone_id, now.category, now.month, now.requests
