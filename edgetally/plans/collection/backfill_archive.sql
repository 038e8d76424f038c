-- uses: split_windows, accepted_hours
WITH as_planned AS (
    SELECT run_seq, zone_id, list([chunk_since, chunk_until] ORDER BY chunk_since)
    FROM split_windows WHERE chunk_total >= 2 GROUP BY ALL
    INTERSECT
    SELECT run_seq, zone_id, list([chunk_since, chunk_until] ORDER BY chunk_since) FROM landed_chunks GROUP BY ALL
),
winners AS (
    SELECT zone_id, ts, max(run_seq) AS run_seq FROM accepted_hours SEMI JOIN as_planned USING (run_seq) GROUP BY ALL
)
SELECT * EXCLUDE (run_seq, chunk_since, group_no)
FROM normalize_groups SEMI JOIN winners USING (zone_id, ts, run_seq)
