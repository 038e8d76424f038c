SELECT zone_id, ts, path, country, status, count, sample_interval, est_requests AS old_estimate,
    round_even(count * if(sample_interval = 0, 1, sample_interval), 0)::BIGINT AS new_estimate
FROM requests_hourly
WHERE old_estimate <> new_estimate
