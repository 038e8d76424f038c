-- uses: stream_ingest
SELECT * FROM requests_hourly ANTI JOIN accepted_hours USING (zone_id, ts)
UNION ALL
SELECT * EXCLUDE (run_seq) FROM stream_ingest
