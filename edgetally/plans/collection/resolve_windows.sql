-- Reads the extended forms of ISO 8601. The basic and week forms have tests of their own.
WITH arguments AS (
    SELECT *, list_transform([nullif(since_arg, ''), nullif(until_arg, '')], lambda text: {
        given: text IS NOT NULL,
        moment: if(regexp_matches(text, '^\d{4}-\d\d-\d\d([T ]\d\d:|$)'), try_cast(text AS TIMESTAMPTZ), NULL)
    }) AS bounds
    FROM collector_runs
),
windows AS (
    SELECT run_seq, zone_id,
        len(list_filter(bounds, lambda bound: bound.given AND bound.moment IS NULL)) > 0 AS bad,
        if(bad, NULL, coalesce(bounds[2].moment, date_trunc('hour', started_at))) AS until,
        if(bad, NULL, coalesce(bounds[1].moment, until - to_hours(coalesce(hours_arg, 4)))) AS since
    FROM arguments
)
SELECT run_seq, zone_id, since, until,
    CASE
        WHEN bad THEN 'bad_argument'
        WHEN since >= until THEN 'empty'
        WHEN since <> date_trunc('hour', since) OR until <> date_trunc('hour', until) THEN 'partial_hour'
        ELSE 'ok'
    END AS state
FROM windows
