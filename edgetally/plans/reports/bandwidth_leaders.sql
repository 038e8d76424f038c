-- uses: recent_facts
WITH paths AS (
    SELECT zone_id, path, category, sum(est_requests)::BIGINT AS requests,
        sum(round_even(bytes * if(sample_interval = 0, 1, sample_interval), 0)::BIGINT)::BIGINT AS est_bytes
    FROM recent_facts
    GROUP BY ALL
)
SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY est_bytes DESC, path)::INT AS rank, * EXCLUDE (zone_id)
FROM paths
QUALIFY rank <= 15
