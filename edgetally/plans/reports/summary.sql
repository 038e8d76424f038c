-- uses: period_facts
WITH sums AS (SELECT zone_id, period, category, sum(est_requests) AS requests FROM period_facts GROUP BY ALL),
totals AS (SELECT zone_id, period, sum(requests) AS total FROM sums GROUP BY ALL)
SELECT zone_id, period, category,
    row_number() OVER (PARTITION BY zone_id, period ORDER BY requests DESC, category)::INT AS rank,
    requests::BIGINT AS requests,
    (2000 * requests + total) // nullif(2 * total, 0) / 10 AS pct
FROM sums JOIN totals USING (zone_id, period)
