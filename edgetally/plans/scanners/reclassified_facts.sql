-- Every archive row under every rule set.
-- uses: rule_matches
SELECT rule_set, zone_id, path, est_requests, coalesce(category, 'spam') AS category
FROM (SELECT *, unnest((SELECT list(DISTINCT rule_set) FROM path_rules)) AS rule_set FROM requests_hourly)
LEFT JOIN (FROM rule_matches WHERE wins) USING (rule_set, path)
