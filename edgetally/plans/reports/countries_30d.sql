-- uses: recent_facts
SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY sum(est_requests) DESC, country)::INT AS rank,
    country, sum(est_requests)::BIGINT AS requests
FROM recent_facts
WHERE category <> 'spam' AND status IN (200, 304)
GROUP BY zone_id, country
