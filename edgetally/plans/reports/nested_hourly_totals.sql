-- uses: hourly_totals
SELECT zone_id, ts, sum(requests) FILTER (breakdown = 'total')::BIGINT AS requests, sum(bytes)::BIGINT AS bytes,
    list({country: item, requests: requests} ORDER BY item) FILTER (breakdown = 'country') AS countries,
    list_sort(list({status: try_cast(item AS SMALLINT), requests: requests}) FILTER (breakdown = 'status'))
        AS statuses
FROM hourly_totals
GROUP BY ALL
