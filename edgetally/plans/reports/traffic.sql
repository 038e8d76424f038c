-- uses: period_facts
SELECT zone_id, period, granularity, epoch_ms(date_trunc(granularity, make_timestamp(epoch_us(ts)))) AS ts_ms,
    coalesce(sum(est_requests) FILTER (category = 'blog'), 0)::BIGINT AS blog,
    coalesce(sum(est_requests) FILTER (category = 'site'), 0)::BIGINT AS site,
    coalesce(sum(est_requests) FILTER (category = 'spam'), 0)::BIGINT AS spam,
    sum(est_requests)::BIGINT AS total
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS granularity FROM period_facts)
GROUP BY ALL
