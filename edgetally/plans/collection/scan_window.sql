-- uses: split_windows
SELECT run_seq, chunk_no, zone_id, chunk_since, chunk_until, landed_at IS NOT NULL AS answered, body
FROM split_windows
LEFT JOIN (SELECT DISTINCT * FROM landed_responses) USING (run_seq, zone_id, chunk_since, chunk_until)
