-- uses: collect_archive
SELECT zone_id, ts::DATE AS d, count(*) AS row_count, count(DISTINCT path) AS paths, sum(count)::BIGINT AS hits,
    sum(est_requests)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes
FROM collect_archive
GROUP BY zone_id, d
