-- uses: accepted_hours
WITH wanted AS (
    SELECT zone_id, TIMESTAMPTZ '2024-01-31 00:00:00+00' - to_hours(unnest(range(1, 721))) AS ts FROM zones
    EXCEPT SELECT zone_id, ts FROM requests_hourly
    EXCEPT SELECT zone_id, ts FROM accepted_hours
),
stretches AS (
    SELECT *, epoch(ts) / 3600 - row_number() OVER (PARTITION BY zone_id ORDER BY ts) AS stretch FROM wanted
)
SELECT zone_id, min(ts) AS chunk_since, max(ts) + INTERVAL 1 HOUR AS chunk_until, count(*)::INT AS hours
FROM (SELECT *, (row_number() OVER (PARTITION BY zone_id, stretch ORDER BY ts) - 1) // 24 AS chunk FROM stretches)
GROUP BY zone_id, stretch, chunk
