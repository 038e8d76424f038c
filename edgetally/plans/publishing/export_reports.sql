-- uses: summary, traffic, top_blog, top_countries, health
SELECT zone_id, 'summary' AS report, rank AS position, category AS item, requests AS value
FROM summary WHERE period = 'week'
UNION ALL
SELECT zone_id, 'traffic', row_number() OVER (PARTITION BY zone_id ORDER BY ts_ms)::INT, ts_ms::VARCHAR, total
FROM traffic WHERE period = 'week' AND granularity = 'day'
UNION ALL SELECT zone_id, 'top_blog', rank, path, requests FROM top_blog WHERE period = 'week'
UNION ALL SELECT zone_id, 'top_countries', rank, country, requests FROM top_countries WHERE period = 'week'
UNION ALL SELECT zone_id, 'health', 1, '', "rows" FROM health
