"""Tests for reports, using datasets small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, grouping_id

from edgetally.functions.times import utc_month
from edgetally.operators import (
    coverage,
    dashboard,
    presentation,
    reports,
    rollup,
    rules,
    site_health,
    totals,
)
from edgetally.operators.periods import GRANULARITIES, PERIODS
from edgetally.schemas import COLLECTOR_RUNS_SCHEMA
from tests.rows import (
    NOW,
    at,
    make_classified_df,
    fact,
    make_df,
    make_request_log_df,
    make_request,
    values,
    zones,
)


@pytest.fixture
def site():
    return make_classified_df(
        fact("/cgi-bin/luci", 52, country="NL", status=403),
        fact("/blog/sourdough/", 62, country="JP"),
        fact("/tags/baking/", 9, country="JP", status=304),
        fact("/blog/sourdough/", 27, country="BR"),
        fact("/blog/unwritten/", 8, country="BR", status=404),
        fact("/cgi-bin/luci", 17, country="NL", status=404),
        fact("/favicon.ico", 35, country="KE"),
    )


def test_category_split(site):
    assert values(
        dashboard.summary(site, NOW, "all"), "rank", "category", "requests", "pct"
    ) == [
        (1, "blog", 97, 46.2),
        (2, "spam", 69, 32.9),
        (3, "site", 44, 21.0),
    ]
    assert values(reports.compute_daily_split(site)) == [
        (1, at(-1).date(), 97, 44, 69, 210)
    ]


def test_rankings(site):
    countries = values(
        reports.recent_countries(site, NOW), "rank", "country", "requests"
    )
    assert countries == [(1, "JP", 71), (2, "KE", 35), (3, "BR", 27)]
    assert values(reports.recent_top_spam(site, NOW, limit=1)) == [
        (1, 1, "/cgi-bin/luci", 403, 52)
    ]


def test_top_posts_counts_only_served_requests_and_breaks_ties_by_code_point():
    rows = [
        fact("/blog/🚀", 10),
        fact("/blog/～", 10),
        fact("/blog/a", 50, status=404),
        fact("/blog/a", 9, status=206),
    ]
    assert values(
        dashboard.top_posts(make_classified_df(*rows), NOW, "day", limit=1), "path"
    ) == [("/blog/～",)]


def test_period_has_exclusive_lower_bound_and_no_upper_bound():
    classified_df = make_classified_df(
        fact(requests=1, hour=-24),
        fact(requests=10, hour=-23),
        fact(requests=100, hour=5),
    )
    assert values(dashboard.summary(classified_df, NOW, "day"), "requests") == [(110,)]


@pytest.mark.parametrize(
    ("period", "granularity"), list(zip(PERIODS, GRANULARITIES * 2))
)
def test_traffic_for_one_period_and_granularity_matches_filtered_full_result(
    period, granularity
):
    classified_df = make_classified_df(
        *(fact(requests=hours, hour=-hours) for hours in range(0, 9000, 23))
    )
    as_of = at(-7.5)
    expected = [
        row
        for row in values(dashboard.traffic(classified_df, as_of))
        if row[1:3] == (period, granularity)
    ]
    assert (
        values(dashboard.traffic(classified_df, as_of, period, granularity)) == expected
    )


def test_rejects_unknown_period_or_granularity(site):
    for report in (
        dashboard.summary,
        dashboard.traffic,
        dashboard.top_posts,
        dashboard.top_countries,
    ):
        with pytest.raises(ValueError, match="unknown period"):
            report(site, NOW, "decade")
    with pytest.raises(ValueError, match="unknown granularity"):
        dashboard.traffic(site, NOW, "week", "minute")


def test_kpis_include_zones_without_traffic(site):
    classified_df = site.union(make_classified_df(fact(zone=2, hour=-1000)))
    assert values(presentation.compute_kpis(classified_df, zones(3), NOW, "day")) == [
        (1, "day", 97, 44, 32.9, "97", "44", "32.9%"),
        (2, "day", 0, 0, 0.0, "0", "0", "0%"),
        (3, "day", 0, 0, 0.0, "0", "0", "0%"),
    ]


def test_hiding_spam_leaves_other_series_unchanged(site):
    traffic_df = dashboard.traffic(site, NOW, "week", "day")
    non_spam_rows = [
        row
        for row in values(presentation.build_chart_series(traffic_df))
        if row[1] != "spam"
    ]
    assert (
        values(presentation.build_chart_series(traffic_df, show_spam=False))
        == non_spam_rows
    )


def test_map_regions_fall_back_to_join_above_max_regions(site):
    keys = ["jp", *map(str, range(2 * presentation.MAX_REGIONS))]
    regions_df = make_df(
        "region_key string, name string", [(key, None) for key in keys]
    )
    map_df = presentation.build_map_regions(
        dashboard.top_countries(site, NOW, "week"), regions_df
    )
    assert values(map_df, "region_key", "requests") == sorted(
        (key, 71 if key == "jp" else None) for key in keys
    )


def test_rollup_sums_weights_exactly():
    """Summing 25 weights of 0.1 as doubles gives slightly more than 2.5, which would incorrectly round up."""
    requests_df = make_request_log_df(
        *(make_request(request_id, at(-0.5), interval=0.1) for request_id in range(25))
    )
    assert values(
        rollup.rollup_hourly(requests_df, NOW),
        "count",
        "sample_interval",
        "est_requests",
    ) == [(25, 0.1, 2)]


def test_rollup_excludes_incomplete_hour():
    requests_df = make_request_log_df(
        make_request(1, at(-0.1)), make_request(2, at(0.1))
    )
    assert values(rollup.rollup_hourly(requests_df, at(0.5)), "ts") == [(at(-1),)]


def test_cube_counts_distinct_zones_across_id_buckets():
    zone_ids = [-(2**63), -65, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    cube_df = totals.build_traffic_cube(
        make_classified_df(
            *(
                fact(zone=zone, status=status)
                for zone in zone_ids
                for status in (200, 404)
            )
        )
    )
    assert set(values(cube_df, "zones")) == {(len(zone_ids),)}
    assert values(cube_df.filter("level = 15"), "requests") == [(2 * len(zone_ids),)]


def test_cube_matches_builtin_cube_with_nulls_duplicates_and_skew():
    skewed_rows = [
        fact("/blog/a", hour=-400 * step, status=200 + step % 3, zone=640)
        for step in range(30)
    ]
    null_rows = [
        fact(None),
        fact(country=None),
        fact(status=None),
        fact(zone=None),
        fact(requests=None, size=None),
    ]
    classified_df = make_classified_df(
        *skewed_rows, *null_rows, fact(), fact(), fact("", country=""), fact(zone=2)
    )
    expected_df = (
        classified_df.withColumn("month", utc_month("ts"))
        .cube("month", "category", "country", "status")
        .agg(
            grouping_id().alias("level"),
            F.sum("est_requests").alias("requests"),
            F.sum("bytes").alias("bytes"),
            count_distinct("zone_id").alias("zones"),
        )
    )
    assert values(
        totals.build_traffic_cube(classified_df), *expected_df.columns
    ) == values(expected_df)
    assert totals.build_traffic_cube(make_classified_df()).isEmpty()


def test_incident_ends_at_first_healthy_or_idle_hour():
    classified_df = make_classified_df(
        *(fact(hour=hour, status=503) for hour in (-9, -8, -7, -6, -4)),
        fact(hour=-8, requests=3),
        fact(hour=-7, requests=4),
        fact("/shell.php", hour=-5, status=500),
    )
    assert values(site_health.find_server_error_incidents(classified_df)) == [
        (1, at(-9), at(-7), 5, 2),
        (1, at(-6), at(-5), 1, 1),
        (1, at(-4), at(-3), 1, 1),
    ]


def test_bandwidth_is_corrected_for_sampling():
    classified_df = make_classified_df(
        fact("/", size=200),
        fact("/blog/a", 3, interval=2.5, size=101),
        fact("/old", hour=-720),
    )
    assert values(site_health.rank_paths_by_bandwidth(classified_df, NOW)) == [
        (1, 1, "/blog/a", "blog", 3, 252),
        (1, 2, "/", "site", 1, 200),
    ]


def test_lookback_covers_up_to_three_missed_runs():
    start_hours = [-13.9, -13.1, -9.9, -4.9, -3.9, 0.1]
    runs_df = make_df(
        COLLECTOR_RUNS_SCHEMA,
        [
            (run_seq, 1, at(hour), None, None, None)
            for run_seq, hour in enumerate(start_hours)
        ],
    )
    assert values(coverage.find_missed_starts(runs_df, NOW)) == [
        (1, at(-13), at(-10), 3, 0),
        (1, at(-9), at(-5), 4, 1),
        (1, at(-3), at(0), 3, 0),
    ]


def test_proposes_rules_for_served_spam_and_content_missing_from_all_zones():
    classified_df = make_classified_df(
        fact("/feed.xml", 10),
        fact("/rarely-read", 9),
        fact("/blog/broken-link", 50, status=404),
        *(
            fact(path, 5, zone=zone, status=404)
            for path in ("/about.php", "/blog/moved")
            for zone in (1, 2)
        ),
        fact("/blog/moved", hour=-9000),
    )
    assert values(rules.propose_rules(classified_df), "pattern", "category") == [
        ("/about.php", "spam"),
        ("/feed.xml", "site"),
    ]
