-- uses: winning_totals
SELECT zone_id, ts, probe_id, requests, bytes FROM winning_totals WHERE breakdown = 'total'
