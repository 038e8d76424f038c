-- Each landed response once, opened.
-- uses: response_bodies
SELECT landed.* EXCLUDE (body), opened.* EXCLUDE (body, dataset)
FROM (SELECT DISTINCT * FROM landed_responses) AS landed
JOIN response_bodies AS opened
    ON opened.body IS NOT DISTINCT FROM landed.body AND dataset = 'httpRequestsAdaptiveGroups'
