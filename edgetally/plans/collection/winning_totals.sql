-- The total and the entries of the group that wins each zone and hour.
-- uses: unwrap_hourly_totals
SELECT *
FROM unwrap_hourly_totals
WHERE ts IS NOT NULL
QUALIFY rank() OVER (PARTITION BY zone_id, ts ORDER BY probe_id DESC, group_no DESC) = 1
