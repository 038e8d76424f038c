WITH mended AS (
    SELECT * REPLACE (
        coalesce(path, '') AS path, coalesce(country, '') AS country, coalesce(bytes, 0) AS bytes,
        coalesce(nullif(sample_interval, 0), 1) AS sample_interval
    )
    FROM imported_hourly
    WHERE ts = date_trunc('hour', ts) AND status IS NOT NULL AND count IS NOT NULL
)
SELECT * FROM requests_hourly
UNION ALL
SELECT zone_id, ts, path, country, status, count, sample_interval,
    coalesce(est_requests, round_even(count * sample_interval, 0)::BIGINT), bytes
FROM mended ANTI JOIN requests_hourly USING (zone_id, ts)
QUALIFY row_number() OVER (PARTITION BY zone_id, ts, path, country, status ORDER BY row_id DESC) = 1
