-- Every archived path with every rule that matches it, and whether that rule decides within its set.
SELECT path, path_rules.*, row_number() OVER (PARTITION BY rule_set, path ORDER BY priority, rule_id) = 1 AS wins
FROM (SELECT DISTINCT path FROM requests_hourly)
JOIN path_rules ON CASE match_kind
    WHEN 'exact' THEN path = pattern
    WHEN 'prefix' THEN starts_with(path, pattern)
    WHEN 'suffix' THEN ends_with(path, pattern)
    WHEN 'contains' THEN contains(path, pattern)
END
