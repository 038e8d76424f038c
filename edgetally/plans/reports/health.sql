SELECT zone_id, count(ts) AS "rows", min(ts) AS since, max(ts) AS until, epoch_ms(max(ts)) // 1000 AS until_ts
FROM zones FULL JOIN requests_hourly USING (zone_id)
GROUP BY zone_id
