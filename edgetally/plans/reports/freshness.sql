-- uses: health
SELECT zone_id, until_ts,
    floor((epoch(TIMESTAMPTZ '2024-01-31 00:00:00+00') - nullif(until_ts, 0)) / 60)::BIGINT AS age_minutes,
    CASE
        WHEN age_minutes IS NULL THEN 'no data'
        WHEN age_minutes <= 0 THEN 'just now'
        WHEN age_minutes < 60 THEN age_minutes || 'm ago'
        WHEN age_minutes < 1440 THEN age_minutes // 60 || 'h ago'
        ELSE age_minutes // 1440 || 'd ago'
    END AS age_label,
    CASE WHEN age_minutes < 180 THEN 'ok' WHEN age_minutes < 720 THEN 'warn' ELSE 'dead' END AS status
FROM health
