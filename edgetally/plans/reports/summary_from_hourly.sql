-- Shares are rounded half up in whole numbers, so that no binary fraction decides a tie.
-- uses: classify
SELECT category, row_number() OVER (ORDER BY requests DESC, category)::INT AS rank, requests::BIGINT AS requests,
    (2000 * requests + total) // nullif(2 * total, 0) / 10 AS pct
FROM (
    SELECT category, sum(est_requests) AS requests, (SELECT sum(est_requests) FROM classify) AS total
    FROM classify
    GROUP BY category
)
