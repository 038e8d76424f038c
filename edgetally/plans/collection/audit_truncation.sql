-- uses: landed_chunks
SELECT run_seq, chunk_since, zone_id, chunk_until, group_count, group_count = 10000 AS truncated
FROM landed_chunks
WHERE verdict IN ('ok', 'no_groups')
