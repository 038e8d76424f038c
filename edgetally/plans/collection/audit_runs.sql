-- uses: repeated_keys
SELECT run_seq, zone_id, count(*)::INT AS chunks,
    CASE
        WHEN bool_or(verdict NOT IN ('ok', 'no_groups')) THEN 'bad_response'
        WHEN count(*) <> max(chunk_total) THEN 'incomplete'
        WHEN bool_or(chunk_since >= chunk_until OR chunk_since <> date_trunc('hour', chunk_since)
            OR chunk_until <> date_trunc('hour', chunk_until)) THEN 'bad_window'
        WHEN run_seq IN (SELECT run_seq FROM landed_groups WHERE NOT good) THEN 'bad_group'
        WHEN run_seq IN (
            SELECT run_seq FROM landed_groups
            WHERE ts <> date_trunc('hour', ts) OR ts < chunk_since OR ts >= chunk_until
        ) THEN 'stray_group'
        WHEN run_seq IN (SELECT run_seq FROM repeated_keys) THEN 'duplicate_key'
        ELSE 'accepted'
    END AS outcome
FROM landed_chunks
GROUP BY run_seq, zone_id
