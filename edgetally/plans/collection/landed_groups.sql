-- Every group of every landed response, typed. An unusable value is null.
-- uses: landed_chunks
WITH texts AS (
    SELECT run_seq, chunk_since, chunk_until, zone_id, group_no,
        sent ->> '$.dimensions.datetimeHour' AS hour_text,
        coalesce(sent ->> '$.dimensions.clientRequestPath', '') AS path,
        coalesce(sent ->> '$.dimensions.clientCountryName', '') AS country,
        sent ->> '$.dimensions.edgeResponseStatus' AS status_text,
        sent ->> '$.count' AS count_text,
        try_cast(coalesce(sent ->> '$.avg.sampleInterval', '1') AS DOUBLE) AS multiplier,
        try_cast(coalesce(sent ->> '$.sum.edgeResponseBytes', '0') AS DECIMAL(38, 6)) AS size,
        (sent ->> '$.avg.sampleInterval') IS NOT NULL AS has_interval,
        (sent ->> '$.sum.edgeResponseBytes') IS NOT NULL AS has_size
    FROM (SELECT *, unnest(group_list) AS sent, generate_subscripts(group_list, 1) AS group_no FROM landed_chunks)
)
SELECT run_seq, chunk_since, chunk_until, group_no::INT AS group_no, zone_id,
    if(regexp_full_match(hour_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'), try_cast(hour_text AS TIMESTAMPTZ), NULL)
        AS ts,
    path, country,
    if(regexp_full_match(status_text, '-?\d+(\.0+)?'), try_cast(status_text AS SMALLINT), NULL) AS status,
    if(regexp_full_match(count_text, '-?\d+(\.0+)?'), try_cast(count_text AS BIGINT), NULL) AS count,
    if(multiplier = 0, 1, multiplier) AS sample_interval,
    round_even(count * sample_interval, 0)::BIGINT AS est_requests,
    trunc(size)::BIGINT AS bytes,
    if(has_size, bytes, NULL) AS raw_bytes,
    if(has_interval, multiplier, NULL) AS raw_interval,
    ts IS NOT NULL AND status IS NOT NULL AND est_requests IS NOT NULL AND bytes IS NOT NULL AS good
FROM texts
