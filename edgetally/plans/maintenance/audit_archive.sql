SELECT zone_id,
    count(*) FILTER (list_contains([
        ts IS NULL, path IS NULL, country IS NULL, status IS NULL, count IS NULL, sample_interval IS NULL,
        est_requests IS NULL, bytes IS NULL, zone_id IS NULL
    ], true)) AS null_rows,
    count(*) - count(DISTINCT (ts, path, country, status)) AS surplus_rows,
    count(*) FILTER (ts <> date_trunc('hour', ts)) AS stray_rows
FROM requests_hourly
GROUP BY zone_id
