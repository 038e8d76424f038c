-- uses: unique_requests
SELECT zone_id, hours_late, count(*) AS hits, max(share) AS cumulative_share, hours_late <= 3 AS caught
FROM (
    SELECT zone_id, greatest(date_sub('hour', hour_start, date_trunc('hour', received_at)), 0) AS hours_late,
        cume_dist() OVER (PARTITION BY zone_id ORDER BY hours_late) AS share
    FROM unique_requests
)
GROUP BY zone_id, hours_late
