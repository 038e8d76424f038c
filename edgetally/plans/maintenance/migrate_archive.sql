SELECT *, round_even(bytes * sample_interval, 0)::BIGINT AS est_bytes, NULL::BIGINT AS visits FROM requests_hourly
