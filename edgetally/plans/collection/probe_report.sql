-- uses: opened_probes
SELECT probe_id, zone_id, dataset, floor((epoch(window_until) - epoch(window_since)) / 3600)::BIGINT AS window_hours,
    verdict, group_count,
    len(list_filter(group_list, lambda sent: (sent ->> '$.dimensions.clientRequestPath') <> ''))::INT AS path_groups,
    messages
FROM opened_probes
