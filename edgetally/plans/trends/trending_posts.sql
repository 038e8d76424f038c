-- uses: post_reads
WITH weeks AS (
    SELECT zone_id, path,
        coalesce(sum(est_requests) FILTER (ts > TIMESTAMPTZ '2024-01-24 00:00:00+00'), 0)::BIGINT AS this_week,
        sum(est_requests)::BIGINT - this_week AS last_week,
        this_week - last_week AS gain
    FROM post_reads
    WHERE ts > TIMESTAMPTZ '2024-01-17 00:00:00+00'
    GROUP BY zone_id, path
)
SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY gain DESC, path)::INT AS rank,
    path, this_week, last_week, gain
FROM weeks
WHERE gain > 0
QUALIFY rank <= 15
