-- uses: response_bodies
SELECT probe.* EXCLUDE (body), opened.* EXCLUDE (body, dataset)
FROM probe_responses AS probe
JOIN response_bodies AS opened ON opened.body IS NOT DISTINCT FROM probe.body AND opened.dataset = probe.dataset
