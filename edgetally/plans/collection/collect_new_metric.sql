-- uses: collect_archive
SELECT collect_archive.*, raw_bytes, raw_interval
FROM collect_archive
LEFT JOIN (
    SELECT * FROM landed_groups
    SEMI JOIN stream_ingest USING (run_seq, zone_id, ts)
    WHERE run_seq IN (SELECT run_seq FROM landed_responses WHERE landed_at >= TIMESTAMPTZ '2024-01-30 12:00:00+00')
) USING (zone_id, ts, path, country, status)
