-- The runs in which good groups share a key.
-- uses: normalize_groups
SELECT run_seq, count(*) AS duplicate_keys, sum(copies - 1)::BIGINT AS surplus_rows
FROM (SELECT run_seq, count(*) AS copies FROM normalize_groups GROUP BY run_seq, ts, path, country, status)
WHERE copies > 1
GROUP BY run_seq
