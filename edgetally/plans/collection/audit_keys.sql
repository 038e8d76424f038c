-- uses: repeated_keys
SELECT runs.*, coalesce(duplicate_keys, 0) AS duplicate_keys, coalesce(surplus_rows, 0) AS surplus_rows
FROM (
    SELECT run_seq, zone_id, count(*) AS group_count, count(*) - count(ts) AS bad_hours,
        count(*) - count(count) AS bad_counts, count(*) - count(status) AS bad_statuses
    FROM landed_groups
    GROUP BY ALL
) AS runs
LEFT JOIN repeated_keys USING (run_seq)
WHERE bad_hours + bad_counts + bad_statuses > 0 OR duplicate_keys > 0
