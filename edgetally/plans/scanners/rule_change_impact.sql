-- uses: reclassified_facts, path_categories
SELECT rule_set, path, today.category AS old_category, edited.category AS new_category,
    count(DISTINCT zone_id) AS zones, sum(est_requests)::BIGINT AS requests
FROM reclassified_facts AS edited JOIN path_categories AS today USING (path)
WHERE today.category <> edited.category
GROUP BY ALL
