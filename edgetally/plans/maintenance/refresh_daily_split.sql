-- Landed paths can be new to the archive and the log, so the default rules are applied here directly.
-- uses: collect_archive
WITH days AS (
    SELECT zone_id, ts::DATE AS d,
        coalesce(sum(est_requests) FILTER (starts_with(path, '/blog/')), 0)::BIGINT AS blog,
        coalesce(sum(est_requests) FILTER (regexp_matches(path,
            '^/?$|^/(index\.html|sitemap\.xml(\.gz)?|robots\.txt|favicon\.ico|manifest\.json|404\.html|search\.html)$'
            || '|^/(assets/|categories/|tags/|archive|about)'
        )), 0)::BIGINT AS site,
        sum(est_requests)::BIGINT AS total
    FROM collect_archive
    GROUP BY ALL
)
SELECT zone_id, d, blog, site, total - blog - site AS spam, total,
    (zone_id, d) IN (SELECT (zone_id, ts::DATE) FROM accepted_hours) AS refreshed
FROM days
