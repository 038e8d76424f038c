-- uses: unique_requests
SELECT zone_id, ts::DATE AS d,
    coalesce(fsum(weight) FILTER (category = 'blog'), 0) AS blog,
    coalesce(fsum(weight) FILTER (category = 'site'), 0) AS site,
    coalesce(fsum(weight) FILTER (category = 'spam'), 0) AS spam,
    fsum(weight) AS total
FROM unique_requests
GROUP BY ALL
