-- uses: hourly_totals, winning_totals
SELECT zone_id, ts, breakdown, item, 'sampled' AS source, requests, bytes FROM hourly_totals
UNION ALL
SELECT zone_id, ts, breakdown, item, 'fallback', sum(requests)::BIGINT, sum(bytes)::BIGINT
FROM winning_totals ANTI JOIN requests_hourly USING (zone_id, ts)
GROUP BY zone_id, ts, breakdown, item
