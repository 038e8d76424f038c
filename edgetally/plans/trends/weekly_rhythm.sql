-- uses: classify
WITH hours AS (
    SELECT zone_id, weekday::INT AS weekday, hour::INT AS hour,
        coalesce(sum(est_requests) FILTER (category <> 'spam' AND status IN (200, 304)), 0)::BIGINT
            AS legit_requests,
        coalesce(sum(est_requests) FILTER (category = 'spam'), 0)::BIGINT AS spam_requests
    FROM (
        SELECT *, unnest(range(24)) AS hour
        FROM (SELECT zone_id, unnest(range(1, 8)) AS weekday FROM (SELECT DISTINCT zone_id FROM requests_hourly))
    )
    LEFT JOIN (SELECT *, isodow(ts) AS weekday, hour(ts) AS hour FROM classify) USING (zone_id, weekday, hour)
    GROUP BY ALL
)
SELECT *, legit_requests / nullif(sum(legit_requests) OVER (PARTITION BY zone_id), 0) AS legit_share FROM hours
