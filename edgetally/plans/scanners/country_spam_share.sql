-- uses: recent_facts
SELECT country, name, sum(est_requests)::BIGINT AS requests,
    coalesce(sum(est_requests) FILTER (category = 'spam'), 0)::BIGINT AS spam_requests,
    coalesce(sum(est_requests) FILTER (category <> 'spam' AND status IN (200, 304)), 0)::BIGINT AS legit_requests,
    (2000 * spam_requests + requests) // nullif(2 * requests, 0) / 10 AS spam_pct
FROM recent_facts LEFT JOIN geo_regions ON region_key = lower(country)
GROUP BY country, name
