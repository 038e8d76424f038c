-- uses: rule_matches
SELECT rule_id, path_rules.rule_set, count(path) AS matched_paths, count(*) FILTER (wins) AS won_paths,
    coalesce(sum(requests) FILTER (wins), 0)::BIGINT AS won_requests,
    CASE WHEN won_paths > 0 THEN 'active' WHEN matched_paths > 0 THEN 'shadowed' ELSE 'unused' END AS state
FROM path_rules
LEFT JOIN rule_matches USING (rule_id)
LEFT JOIN (SELECT path, sum(est_requests) AS requests FROM requests_hourly GROUP BY ALL) USING (path)
GROUP BY rule_id, path_rules.rule_set
