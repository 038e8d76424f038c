-- Every distinct body of a landed response or a probe, opened for the dataset that was asked for.
WITH documents AS (
    SELECT body, dataset, if(json_valid(body), body, 'null')::JSON AS document
    FROM (
        SELECT body, 'httpRequestsAdaptiveGroups' AS dataset FROM landed_responses
        UNION SELECT body, dataset FROM probe_responses
    )
),
verdicts AS (
    SELECT *, json_extract(document, '$.data.viewer.zones[0].' || dataset) AS listed,
        CASE
            WHEN json_type(document) <> 'OBJECT' THEN 'unreadable'
            WHEN json_array_length(document, '$.errors') > 0 THEN 'errors'
            WHEN coalesce(json_array_length(document, '$.data.viewer.zones'), 0) = 0 THEN 'no_zones'
            WHEN json_type(listed) IS DISTINCT FROM 'ARRAY' THEN 'no_dataset'
            WHEN json_array_length(listed) = 0 THEN 'no_groups'
            ELSE 'ok'
        END AS verdict
    FROM documents
)
SELECT body, dataset, verdict,
    if(verdict IN ('ok', 'no_groups'), json_extract(listed, '$[*]'), NULL) AS group_list,
    len(group_list)::INT AS group_count,
    if(verdict = 'errors',
        coalesce(list_aggregate(json_extract_string(document, '$.errors[*].message'), 'string_agg', '; '), ''),
        NULL) AS messages
FROM verdicts
