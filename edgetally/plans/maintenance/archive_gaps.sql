WITH missing AS (
    SELECT zone_id, unnest(range(min(ts), TIMESTAMPTZ '2024-01-31 00:00:00+00', INTERVAL 1 HOUR)) AS ts
    FROM requests_hourly GROUP BY zone_id
    EXCEPT SELECT zone_id, ts FROM requests_hourly
)
SELECT zone_id, min(ts) AS gap_since, max(ts) + INTERVAL 1 HOUR AS gap_until, count(*) AS hours,
    count(*) FILTER (ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00') AS recoverable_hours
FROM (SELECT *, epoch(ts) / 3600 - row_number() OVER (PARTITION BY zone_id ORDER BY ts) AS stretch FROM missing)
GROUP BY zone_id, stretch
