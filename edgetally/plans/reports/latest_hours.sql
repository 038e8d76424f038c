SELECT zone_id, ts, row_number() OVER (PARTITION BY zone_id ORDER BY ts DESC)::INT AS rank,
    sum(est_requests)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes
FROM requests_hourly
WHERE ts >= TIMESTAMPTZ '2024-01-24 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-31 00:00:00+00'
GROUP BY zone_id, ts
QUALIFY rank <= 50
