SELECT zone_id, ts::DATE AS d, '20240131-000000' AS snapshot, count(*) AS row_count, count(DISTINCT path) AS paths,
    sum(count)::BIGINT AS hits, sum(est_requests)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes
FROM requests_hourly
GROUP BY ALL
