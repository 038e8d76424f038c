-- The answer to the plan's default question.
-- uses: daily_split, top_spam_30d
SELECT zone_id, count(*) AS days, count(*) FILTER (spam > blog + site) AS noisy_days, sum(spam)::BIGINT AS spam,
    (SELECT arg_min(path, rank) FROM top_spam_30d WHERE top_spam_30d.zone_id = daily_split.zone_id) AS top_target
FROM daily_split
GROUP BY zone_id
