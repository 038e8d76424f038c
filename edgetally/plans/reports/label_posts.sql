-- uses: post_reads
SELECT zone_id, path, requests,
    coalesce(nullif(if(ends_with(path, '/'), path[7:-2], path[7:]), ''), path) AS slug,
    if(length(slug) > 30, slug[:29] || '…', slug) AS label,
    origin || path AS url
FROM (SELECT zone_id, path, sum(est_requests)::BIGINT AS requests FROM post_reads GROUP BY ALL)
LEFT JOIN zones USING (zone_id)
