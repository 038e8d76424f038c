-- uses: landed_chunks
SELECT run_seq, chunk_since, zone_id, chunk_until, verdict, group_count, messages FROM landed_chunks
