-- uses: opened_probes
SELECT probe_id, zone_id, dataset, generate_subscripts(group_list, 1)::INT AS group_no, unnest(group_list) AS sent
FROM opened_probes
