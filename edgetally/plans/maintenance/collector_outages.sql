-- uses: resolve_windows, audit_runs
WITH attempts AS (
    SELECT run_seq, zone_id, started_at, outcome IS NOT DISTINCT FROM 'accepted' AS succeeded
    FROM collector_runs JOIN resolve_windows USING (run_seq, zone_id) LEFT JOIN audit_runs USING (run_seq, zone_id)
    WHERE state <> 'empty'
)
SELECT min(failure.run_seq) AS first_run_seq, failure.zone_id, max(failure.run_seq) AS last_run_seq,
    count(*) AS failed_runs, arg_min(failure.started_at, failure.run_seq) AS failed_at,
    success.started_at AS recovered_at
FROM (FROM attempts WHERE NOT succeeded) AS failure
ASOF LEFT JOIN (FROM attempts WHERE succeeded) AS success
    ON success.zone_id = failure.zone_id AND failure.run_seq < success.run_seq
GROUP BY failure.zone_id, success.run_seq, success.started_at
