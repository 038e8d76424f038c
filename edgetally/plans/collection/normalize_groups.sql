-- uses: landed_groups
SELECT * EXCLUDE (chunk_until, raw_bytes, raw_interval, good) FROM landed_groups WHERE good
