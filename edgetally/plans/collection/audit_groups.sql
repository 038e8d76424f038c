-- uses: landed_groups
SELECT run_seq, chunk_since, group_no, zone_id, path,
    concat_ws(', ',
        if(ts IS NULL, 'ts', NULL), if(status IS NULL, 'status', NULL), if(count IS NULL, 'count', NULL),
        if(sample_interval IS NULL, 'sample_interval', NULL), if(est_requests IS NULL, 'est_requests', NULL),
        if(bytes IS NULL, 'bytes', NULL)
    ) AS faults
FROM landed_groups
WHERE NOT good
