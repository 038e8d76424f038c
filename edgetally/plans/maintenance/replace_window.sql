-- uses: rollup_hourly
SELECT * FROM requests_hourly
WHERE ts < TIMESTAMPTZ '2024-01-20 06:00:00+00' OR ts >= TIMESTAMPTZ '2024-01-23 18:00:00+00'
UNION ALL
SELECT * FROM rollup_hourly
WHERE ts >= TIMESTAMPTZ '2024-01-20 06:00:00+00' AND ts < TIMESTAMPTZ '2024-01-23 18:00:00+00'
