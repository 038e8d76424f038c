WITH started AS (SELECT DISTINCT zone_id, date_trunc('hour', started_at) AS ts FROM collector_runs),
missed AS (
    SELECT zone_id, unnest(range(min(ts), TIMESTAMPTZ '2024-01-31 00:00:00+00', INTERVAL 1 HOUR)) AS ts
    FROM started
    GROUP BY zone_id
    EXCEPT FROM started
)
SELECT zone_id, min(missed.ts) AS since, max(missed.ts) + INTERVAL 1 HOUR AS until, count(*) AS missed_starts,
    greatest(count(*) - 3, 0) AS lost_hours
FROM missed ASOF JOIN started USING (zone_id, ts)
GROUP BY zone_id, started.ts
