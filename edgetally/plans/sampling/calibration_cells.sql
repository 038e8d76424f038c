-- The cells that calibration starts from, with their targets. The fitting itself is checked in Python.
-- uses: winning_totals
WITH cells AS (
    SELECT zone_id, ts::DATE AS d, country, status, sum(est_requests)::BIGINT AS est_requests
    FROM requests_hourly SEMI JOIN winning_totals USING (zone_id, ts)
    GROUP BY ALL
),
targets AS (
    SELECT zone_id, ts::DATE AS d, breakdown, item, sum(requests)::BIGINT AS requests
    FROM winning_totals SEMI JOIN requests_hourly USING (zone_id, ts)
    GROUP BY ALL
)
SELECT cells.*,
    max(requests) FILTER (breakdown = 'country' AND item = country) AS country_target,
    max(requests) FILTER (breakdown = 'status' AND item = status::VARCHAR) AS status_target
FROM cells JOIN targets USING (zone_id, d)
GROUP BY ALL
