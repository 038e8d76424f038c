-- uses: recent_facts
SELECT zone_id, category, sum(count)::BIGINT AS hits, sum(est_requests)::BIGINT AS requests,
    sqrt(sum(if(sample_interval > 1, count * sample_interval * (sample_interval - 1), 0))) AS std_error,
    greatest(requests - 1.96 * std_error, 0) AS low, requests + 1.96 * std_error AS high
FROM recent_facts
GROUP BY zone_id, category
