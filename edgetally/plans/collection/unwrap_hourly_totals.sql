-- uses: probe_groups
WITH records AS (
    SELECT *, try_cast(sent ->> '$.dimensions.datetime' AS TIMESTAMPTZ) AS ts,
        json_extract(sent, '$.sum.countryMap[*]') AS countries,
        json_extract(sent, '$.sum.responseStatusMap[*]') AS statuses
    FROM probe_groups
    WHERE dataset = 'httpRequests1hGroups'
)
SELECT probe_id, group_no, 'total' AS breakdown, 0 AS entry_no, zone_id, ts, '' AS item,
    try_cast(sent ->> '$.sum.requests' AS BIGINT) AS requests,
    coalesce(
        nullif(try_cast(sent ->> '$.sum.edgeResponseBytes' AS BIGINT), 0), try_cast(sent ->> '$.sum.bytes' AS BIGINT)
    ) AS bytes
FROM records
UNION ALL
SELECT probe_id, group_no, 'country', generate_subscripts(countries, 1)::INT, zone_id, ts,
    coalesce(unnest(countries) ->> 'clientCountryName', ''), try_cast(unnest(countries) ->> 'requests' AS BIGINT), NULL
FROM records
UNION ALL
SELECT probe_id, group_no, 'status', generate_subscripts(statuses, 1)::INT, zone_id, ts,
    coalesce(unnest(statuses) ->> 'edgeResponseStatus', ''), try_cast(unnest(statuses) ->> 'requests' AS BIGINT), NULL
FROM records
