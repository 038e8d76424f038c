-- uses: traffic
SELECT zone_id, unnest(['blog', 'site', 'spam']) AS series, ts_ms, unnest([blog, site, spam]) AS requests
FROM traffic
WHERE period = 'week' AND granularity = 'day'
