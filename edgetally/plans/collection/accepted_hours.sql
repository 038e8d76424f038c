-- Every hour in every chunk of an accepted run.
-- uses: audit_runs
SELECT zone_id, run_seq, chunk_since, chunk_until, group_count,
    unnest(range(chunk_since, chunk_until, INTERVAL 1 HOUR)) AS ts
FROM landed_chunks
WHERE run_seq IN (SELECT run_seq FROM audit_runs WHERE outcome = 'accepted')
