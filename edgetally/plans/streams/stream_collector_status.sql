-- uses: landed_chunks
WITH chunks AS (
    SELECT zone_id, landed_at, chunk_until, verdict IN ('ok', 'no_groups') AS good,
        max(landed_at) FILTER (good) OVER (PARTITION BY zone_id) AS last_good_at
    FROM landed_chunks
)
SELECT zone_id, last_good_at, max(chunk_until) FILTER (good) AS fetched_until,
    count(*) FILTER (NOT good AND landed_at > coalesce(last_good_at, '-infinity')) AS failures,
    CASE
        WHEN last_good_at > TIMESTAMPTZ '2024-01-30 21:00:00+00' THEN 'ok'
        WHEN last_good_at > TIMESTAMPTZ '2024-01-30 12:00:00+00' THEN 'warn'
        ELSE 'dead'
    END AS status
FROM chunks
GROUP BY zone_id, last_good_at
