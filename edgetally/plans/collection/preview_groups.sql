-- uses: probe_groups
WITH shown AS (
    SELECT *, list_transform(
        json_extract_string(sent, ['$.dimensions.edgeResponseStatus', '$.count', '$.sum.edgeResponseBytes']),
        lambda text: if(regexp_full_match(text, '-?\d+(\.0+)?'), try_cast(text AS BIGINT), NULL)
    ) AS integers
    FROM probe_groups
    WHERE dataset = 'httpRequestsAdaptiveGroups' AND group_no <= 10
)
SELECT probe_id, group_no, sent ->> '$.dimensions.datetimeHour' AS hour_text,
    sent ->> '$.dimensions.clientRequestPath' AS path, sent ->> '$.dimensions.clientCountryName' AS country,
    try_cast(integers[1] AS INT) AS status, integers[2] AS count,
    coalesce(nullif(try_cast(sent ->> '$.avg.sampleInterval' AS DOUBLE), 0), 1) AS sample_interval,
    trunc(count * sample_interval)::BIGINT AS est_requests, integers[3] AS bytes
FROM shown
