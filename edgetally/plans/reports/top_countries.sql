-- uses: period_facts
SELECT zone_id, period,
    row_number() OVER (PARTITION BY zone_id, period ORDER BY sum(est_requests) DESC, country)::INT AS rank,
    country, sum(est_requests)::BIGINT AS requests
FROM period_facts
WHERE category <> 'spam' AND status IN (200, 304)
GROUP BY zone_id, period, country
QUALIFY rank <= 15
