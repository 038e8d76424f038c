-- uses: accepted_hours
SELECT * EXCLUDE (run_seq, chunk_since, group_no), run_seq
FROM normalize_groups
SEMI JOIN (SELECT zone_id, ts, max(run_seq) AS run_seq FROM accepted_hours GROUP BY ALL) USING (zone_id, ts, run_seq)
