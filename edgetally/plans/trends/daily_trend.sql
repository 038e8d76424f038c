-- uses: classify
WITH calendar AS (
    SELECT zone_id, unnest(['blog', 'site', 'spam']) AS category, d
    FROM (
        SELECT zone_id, unnest(generate_series(min(ts::DATE), max(ts::DATE), INTERVAL 1 DAY))::DATE AS d
        FROM requests_hourly
        GROUP BY zone_id
    )
),
days AS (
    SELECT zone_id, category, d, coalesce(sum(est_requests), 0)::BIGINT AS requests
    FROM calendar LEFT JOIN (SELECT *, ts::DATE AS d FROM classify) USING (zone_id, category, d)
    GROUP BY ALL
)
SELECT *, if(row_number() OVER series >= 7, avg(requests) OVER (series ROWS 6 PRECEDING), NULL) AS avg_7d,
    (sum(requests) OVER series)::BIGINT AS running_total
FROM days
WINDOW series AS (PARTITION BY zone_id, category ORDER BY d)
