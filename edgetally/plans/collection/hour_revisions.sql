-- uses: hour_readings
WITH hours AS (
    SELECT zone_id, ts, list(requests ORDER BY run_seq) AS seen, list(run_seq ORDER BY run_seq) AS runs
    FROM hour_readings
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT zone_id, ts, len(seen) AS readings, seen[1] AS first_requests, seen[-1] AS last_requests,
    len(list_filter(range(1, len(seen)), lambda i: seen[i] <> seen[i + 1])) AS revisions,
    list_filter(runs, lambda run, i: list_unique(seen[i:]) = 1)[1] AS settled_run_seq
FROM hours
