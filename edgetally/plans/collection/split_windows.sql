-- uses: resolve_windows
SELECT run_seq, row_number() OVER (PARTITION BY run_seq ORDER BY chunk_since)::INT AS chunk_no, zone_id,
    count(*) OVER (PARTITION BY run_seq)::INT AS chunk_total, chunk_since,
    least(chunk_since + INTERVAL 24 HOURS, until) AS chunk_until
FROM (SELECT *, unnest(range(since, until, INTERVAL 24 HOURS)) AS chunk_since FROM resolve_windows)
