-- Rebuilds the zone's archive for every run, from the latest version of each hour up to that run.
-- uses: hour_readings
WITH runs AS (
    SELECT run_seq, zone_id, min(chunk_since) AS since, max(chunk_until) AS until, count(*)::INT AS chunks,
        sum(group_count)::BIGINT AS fetched_rows
    FROM landed_chunks SEMI JOIN accepted_hours USING (run_seq)
    GROUP BY ALL
),
versions AS (
    SELECT zone_id, ts, NULL AS written_by, count(*) AS row_count FROM requests_hourly GROUP BY zone_id, ts
    UNION ALL SELECT zone_id, ts, run_seq, row_count FROM hour_readings
),
states AS (
    SELECT runs.*, ts, first(row_count ORDER BY written_by DESC NULLS LAST) AS row_count
    FROM runs JOIN versions USING (zone_id)
    WHERE written_by IS NULL OR written_by <= run_seq
    GROUP BY ALL
)
SELECT run_seq, zone_id, since, until, chunks, fetched_rows, sum(row_count)::BIGINT AS archive_rows,
    min(ts) FILTER (row_count > 0) AS archive_since, max(ts) FILTER (row_count > 0) AS archive_until
FROM states
GROUP BY ALL
