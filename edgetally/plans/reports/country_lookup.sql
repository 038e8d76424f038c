-- uses: top_countries
WITH leaders AS (SELECT zone_id, lower(country) AS region_key, requests FROM top_countries WHERE period = 'week'),
cells AS (SELECT DISTINCT zone_id, unnest((SELECT list(region_key) FROM geo_regions)) AS region_key FROM leaders)
SELECT zone_id, region_key, name, sum(requests)::BIGINT AS requests
FROM cells JOIN geo_regions USING (region_key) LEFT JOIN leaders USING (zone_id, region_key)
GROUP BY ALL
