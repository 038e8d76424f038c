-- uses: accepted_hours
SELECT zone_id, ts AS chunk_since, ts + INTERVAL 1 HOUR AS chunk_until, run_seq AS truncated_run_seq
FROM (FROM accepted_hours QUALIFY run_seq = max(run_seq) OVER (PARTITION BY zone_id, ts)) AS winner
WHERE group_count = 10000 AND winner.chunk_until > winner.chunk_since + INTERVAL 1 HOUR
    AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-31 00:00:00+00'
