-- uses: classify
SELECT zone_id, ts::DATE AS d,
    coalesce(sum(est_requests) FILTER (category = 'blog'), 0)::BIGINT AS blog,
    coalesce(sum(est_requests) FILTER (category = 'site'), 0)::BIGINT AS site,
    coalesce(sum(est_requests) FILTER (category = 'spam'), 0)::BIGINT AS spam,
    sum(est_requests)::BIGINT AS total
FROM classify
GROUP BY ALL
