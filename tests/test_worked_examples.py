"""Test query plans on small datasets, with expected results calculated by hand independently of the plans' SQL."""

from datetime import date

import pytest

from edgetally.plans.catalog import discover_plans
from edgetally.schemas import SAMPLED_DATASET
from tests.odd_tables import write_tables
from tests.rows import (
    NOW,
    at,
    make_response_body,
    make_chunk,
    fact,
    make_sampled_group,
    make_request,
    format_api_timestamp,
    make_totals_group,
    make_totals_probe,
    values,
)

DAY, WEEK, MONTH = 24, 7 * 24, 30 * 24
YESTERDAY = date(2024, 1, 30)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a plan on the given archive rows and additional tables and collects its output."""

    def run_plan(
        plan_name: str, *archive_rows: tuple, **tables: list[tuple]
    ) -> list[tuple]:
        return values(
            discover_plans()[plan_name](
                spark,
                write_tables(tmp_path, {"requests_hourly": archive_rows, **tables}),
            )
        )

    return run_plan


def test_category_hourly_sums_stored_estimates_and_unscaled_bytes(result):
    rows = (
        fact("/blog/a", 7, count=2, interval=10.0),
        fact("/blog/b", 1, status=500),
        fact("/Blog/a", 3, hour=-2),
    )
    assert result("category_hourly", *rows) == [
        (1, at(-2), "spam", 3, 100),
        (1, at(-1), "blog", 8, 200),
    ]


def test_summary_from_hourly_rounds_half_up_and_breaks_ties_by_name(result):
    rows = fact("/", 1), fact("/blog/a", 1, zone=2, hour=-9000), fact("/x", 14)
    assert result("summary_from_hourly", *rows) == [
        ("blog", 2, 1, 6.3),
        ("site", 3, 1, 6.3),
        ("spam", 1, 14, 87.5),
    ]


def test_label_posts_truncates_long_labels_and_builds_urls(result):
    max_length_slug = "é" * 30
    overlong_slug = "🚀" * 31
    paths = ["/blog/", "/blog/a//", "/blog/b/\n", f"/blog/{max_length_slug}/"]
    rows = (
        *map(fact, paths),
        fact(f"/blog/{overlong_slug}", zone=2, status=304),
        fact("/blog/gone", status=404),
    )
    assert [
        row[3:]
        for row in result("label_posts", *rows, zones=[(1, "https://a.example")])
    ] == [
        ("/blog/", "/blog/", "https://a.example/blog/"),
        ("a/", "a/", "https://a.example/blog/a//"),
        ("b/\n", "b/\n", "https://a.example/blog/b/\n"),
        (
            max_length_slug,
            max_length_slug,
            f"https://a.example/blog/{max_length_slug}/",
        ),
        (overlong_slug, "🚀" * 29 + "…", None),
    ]


def test_country_lookup_sums_case_insensitively_and_counts_unmapped_codes_toward_limit(
    result,
):
    rows = [fact(requests=9, country=f"X{letter}") for letter in "ABCDEFGHIJKLM"]
    rows += (
        fact(requests=5),
        fact(requests=3, country="us"),
        fact(country="DE"),
        fact(requests=99, hour=-WEEK),
    )
    regions = [("us", None), ("de", "Middle")]
    assert result("country_lookup", *rows, geo_regions=regions) == [
        (1, "de", "Middle", None),
        (1, "us", None, 8),
    ]


def test_hourly_totals_flat_and_nested(result):
    rows = fact("/a", 2), fact("/b", 3, country=""), fact("/c", 4, status=404)
    assert [row[2:] for row in result("hourly_totals", *rows)] == [
        ("country", "", 3, None),
        ("country", "US", 6, None),
        ("status", "200", 5, None),
        ("status", "404", 4, None),
        ("total", "", 9, 300),
    ]
    countries = [{"country": "", "requests": 3}, {"country": "US", "requests": 6}]
    statuses = [{"status": 200, "requests": 5}, {"status": 404, "requests": 4}]
    assert result("nested_hourly_totals", *rows) == [
        (1, at(-1), 9, 300, countries, statuses)
    ]


def test_latest_hours_keeps_fifty_per_zone_within_half_open_week(result):
    rows = [fact(hour=hour) for hour in range(-60, 1)] + [
        fact(zone=2, hour=hour) for hour in (-WEEK - 1, -WEEK)
    ]
    expected = [(1, at(-rank), rank, 1, 100) for rank in range(50, 0, -1)] + [
        (2, at(-WEEK), 1, 1, 100)
    ]
    assert result("latest_hours", *rows) == expected


def test_audit_keys_counts_invalid_values_and_duplicates_across_chunks(result):
    valid_chunk = make_chunk(
        1,
        -4,
        0,
        make_response_body(
            make_sampled_group(path="/a"), make_sampled_group(path="/A")
        ),
    )
    invalid_body = make_response_body(
        make_sampled_group("noon", count=None),
        make_sampled_group(status=70_000),
        make_sampled_group(path=None),
        make_sampled_group(path=""),
    )
    responses = [
        valid_chunk,
        valid_chunk,
        make_chunk(2, -4, 0, invalid_body, total=2),
        make_chunk(2, -8, -4, make_response_body(make_sampled_group(path="")), total=2),
    ]
    assert result("audit_keys", landed_responses=responses) == [
        (2, 1, 5, 1, 1, 1, 1, 2)
    ]


def test_audit_archive_detects_nulls_duplicate_keys_and_unaligned_timestamps(result):
    rows = fact(), fact(zone=2, size=None), *[fact(zone=3)] * 3, fact(zone=4, hour=-0.5)
    assert result("audit_archive", *rows) == [
        (1, 0, 0, 0),
        (2, 1, 0, 0),
        (3, 0, 2, 0),
        (4, 0, 0, 1),
    ]


def test_archive_changes_reports_inserts_updates_and_deletes_from_latest_run(result):
    rows = (
        fact("/same"),
        fact("/gone", 5),
        fact("/resampled", 2, count=2),
        fact("/uncovered", hour=-5),
    )
    latest_body = make_response_body(
        make_sampled_group(path="/same"),
        make_sampled_group(path="/new", count=3),
        make_sampled_group(path="/resampled", interval=2),
    )
    responses = [
        make_chunk(2, -4, 0, latest_body),
        make_chunk(1, -4, 0, make_response_body(make_sampled_group(path="/overruled"))),
    ]
    assert [
        (row[2], *row[5:])
        for row in result("archive_changes", *rows, landed_responses=responses)
    ] == [
        ("/gone", "delete", 5, None, 100, None),
        ("/new", "insert", None, 3, None, 100),
        ("/resampled", "update", 2, 2, 100, 100),
    ]


def test_ingest_report_tracks_archive_state_after_each_run(result):
    responses = [
        make_chunk(
            1, -4, 0, make_response_body(make_sampled_group(-3), make_sampled_group(-2))
        ),
        make_chunk(2, -4, 0, "<html>"),
        make_chunk(3, -2, 0, make_response_body()),
        *(
            make_chunk(4, since, since + 5, make_response_body(), total=2)
            for since in (-10, -5)
        ),
    ]
    assert result(
        "ingest_report",
        fact(hour=-9),
        fact(hour=-1),
        fact(zone=2),
        landed_responses=responses,
    ) == [
        (1, 1, at(-4), at(0), 1, 2, 3, at(-9), at(-2)),
        (3, 1, at(-2), at(0), 1, 0, 2, at(-9), at(-3)),
        (4, 1, at(-10), at(0), 2, 0, 0, None, None),
    ]


def test_hour_revisions_counts_revert_to_earlier_value_as_revision(result):
    groups_per_run = [
        [make_sampled_group(count=5)],
        [],
        [make_sampled_group(count=2), make_sampled_group(path="/b", count=3)],
        [make_sampled_group(count=5)],
    ]
    responses = [
        make_chunk(run_id, -1, 0, make_response_body(*groups))
        for run_id, groups in enumerate(groups_per_run, 1)
    ] + [make_chunk(9, -2, -1, make_response_body())]
    assert result("hour_revisions", landed_responses=responses) == [
        (1, at(-1), 4, 5, 5, 2, 3)
    ]


def test_preview_groups_truncates_estimates_and_limits_to_ten_rows(result):
    response_body = make_response_body(
        make_sampled_group("soon", None, "1", 3.5),
        make_sampled_group(count=1.5, interval=0, status="ok", size=None),
        *[make_sampled_group()] * 9,
    )
    rows = result(
        "preview_groups",
        probe_responses=[(7, 1, SAMPLED_DATASET, at(-DAY), NOW, response_body)],
    )
    assert len(rows) == 10 and rows[:2] == [
        (7, 1, "soon", None, "US", 200, 1, 3.5, 3, 100),
        (7, 2, format_api_timestamp(-1), "/", "US", None, None, 1.0, None, None),
    ]


def test_unwrap_hourly_totals_flattens_without_aggregating(result):
    first_group = make_totals_group(
        -1, 5, [("US", 2), ("US", None)], [(None, 5)], bytes=70, edgeResponseBytes=0
    )
    probe = make_totals_probe(
        3, first_group, make_totals_group(None, None, bytes=70, edgeResponseBytes=80)
    )
    assert result("unwrap_hourly_totals", probe_responses=[probe]) == [
        (3, 1, "country", 1, 1, at(-1), "US", 2, None),
        (3, 1, "country", 2, 1, at(-1), "US", None, None),
        (3, 1, "status", 1, 1, at(-1), "", 5, None),
        (3, 1, "total", 0, 1, at(-1), "", 5, 70),
        (3, 2, "total", 0, 1, None, "", None, 80),
    ]


def test_archive_gaps_end_at_current_time_and_are_recoverable_for_thirty_days(result):
    rows = [fact(hour=hour) for hour in (-800, -730, -700, -699, -3, 5)] + [
        fact(zone=2)
    ]
    assert result("archive_gaps", *rows) == [
        (1, at(-799), at(-730), 69, 0),
        (1, at(-729), at(-700), 29, 20),
        (1, at(-698), at(-3), 695, 695),
        (1, at(-2), NOW, 2, 2),
    ]


def test_collector_outages_ignore_empty_runs(result):
    runs = [
        (run_id, 1, at(minutes=run_id), 0 if run_id == 3 else 4, None, None)
        for run_id in range(1, 7)
    ]
    responses = [
        make_chunk(1, -4, 0, make_response_body()),
        make_chunk(2, -4, 0, ""),
        make_chunk(5, -4, 0, make_response_body()),
        make_chunk(6, -4, 0, make_response_body(), zone=2),
    ]
    assert result(
        "collector_outages", collector_runs=runs, landed_responses=responses
    ) == [
        (2, 1, 4, 2, at(minutes=2), at(minutes=5)),
        (6, 1, 6, 1, at(minutes=6), None),
    ]


def test_late_arrivals_count_hour_boundaries_crossed(result):
    log_rows = [
        make_request(request_id, at(-0.01), received=at(hours))
        for request_id, hours in enumerate([-1.5, 0, 2.99, 3])
    ]
    assert result("late_arrivals", request_log=[*log_rows, log_rows[0]]) == [
        (1, 0, 1, 0.25, True),
        (1, 1, 1, 0.5, True),
        (1, 3, 1, 0.75, True),
        (1, 4, 1, 1.0, False),
    ]


def test_log_to_summary_rounds_each_fact_row_before_summing(result):
    log_rows = [
        make_request(request_id, at(-1), f"/blog/{request_id}", interval=2.5)
        for request_id in (1, 2, 2)
    ]
    log_rows += (
        make_request(3, at(-1), None, interval=None),
        make_request(4, at(-1), "/x", status=None),
        make_request(5, NOW, "/x"),
    )
    assert result("log_to_summary", request_log=log_rows) == [
        (1, "blog", 2, 4, 80.0),
        (1, "site", 1, 1, 20.0),
    ]


def test_sampling_activity_aggregates_by_day(result):
    rows = (
        fact("/a", 6, count=3, interval=2.0),
        fact("/b", 4, interval=4.0),
        fact("/c", 2, -2, count=4, interval=0.5),
    )
    assert result("sampling_activity", *rows, fact(hour=0, count=0)) == [
        (1, YESTERDAY, 3, 2, 1, 8, 12, 10, 4.0, 1.5),
        (1, NOW.date(), 1, 0, 0, 0, 1, 0, 1.0, None),
    ]


def test_estimate_confidence_computes_standard_errors_and_intervals(result):
    rows = (
        fact("/blog/a", 100, count=50, interval=2.0),
        fact("/x", 3, count=2, interval=2.0),
        fact("/", interval=0.5),
    )
    assert result("estimate_confidence", *rows, fact(hour=-MONTH, interval=9.0)) == [
        (1, "blog", 50, 100, 10.0, pytest.approx(80.4), pytest.approx(119.6)),
        (1, "site", 1, 1, 0.0, 1.0, 1.0),
        (1, "spam", 2, 3, 2.0, 0.0, pytest.approx(6.92)),
    ]


def test_reconcile_totals_sums_absolute_errors(result):
    probe = make_totals_probe(
        1,
        make_totals_group(-1, 10),
        make_totals_group(-2, 6),
        make_totals_group(-3, None),
        make_totals_group(-30, 0),
    )
    rows = fact(requests=12), fact(requests=50, hour=-3), fact(requests=2, hour=-30)
    assert result("reconcile_totals", *rows, probe_responses=[probe]) == [
        (1, date(2024, 1, 29), 1, 0, 0, 2, 2, None),
        (1, YESTERDAY, 2, 1, 16, 12, 8, 0.75),
    ]


def test_rule_coverage_and_impact(result):
    rows = (
        fact("/blog/a.php", 2),
        fact("/blog/a.php", 3, zone=2),
        fact("/blog/b", 7),
        fact("/", 4),
    )
    rules = [
        (1, "own", 5, "prefix", "/blog/", "blog"),
        (2, "own", 0, "suffix", ".php", "probe"),
        (3, "own", 5, "exact", "/blog/b", "site"),
        (4, "own", 0, "contains", "_", "site"),
        (5, "own", 0, "regex", "/", "site"),
    ]
    assert result("rule_coverage", *rows, path_rules=rules) == [
        (1, "own", 2, 1, 7, "active"),
        (2, "own", 1, 1, 5, "active"),
        (3, "own", 1, 0, 0, "shadowed"),
        (4, "own", 0, 0, 0, "unused"),
        (5, "own", 0, 0, 0, "unused"),
    ]
    assert result("rule_change_impact", *rows, path_rules=rules) == [
        ("own", "/", "site", "spam", 1, 4),
        ("own", "/blog/a.php", "blog", "probe", 2, 5),
    ]


def test_spam_false_positives_require_majority_of_successful_requests(result):
    rows = (
        fact("/feed", 3, hour=-5, status=304),
        fact("/feed", 2, status=404),
        fact("/even"),
        fact("/even", status=500),
    )
    assert result(
        "spam_false_positives", *rows, fact("/old", hour=-MONTH), fact("/")
    ) == [(1, "/feed", 5, 3, at(-5))]


def test_failing_content_paths_include_last_served_timestamp(result):
    rows = [
        fact(path, 2, status=404)
        for path in ("/blog/moved", "/about/x", "/blog/flaky", "/spam")
    ]
    rows += (
        fact("/blog/moved", hour=-MONTH),
        fact("/blog/moved", 9, status=500),
        fact("/blog/flaky", 0),
    )
    assert result("failing_content_paths", *rows) == [
        (1, "/about/x", "site", 2, None),
        (1, "/blog/moved", "blog", 2, at(-MONTH)),
    ]


def test_new_scanner_paths_exclude_paths_previously_seen_in_any_zone(result):
    rows = [fact("/new", 2, hour=-9, zone=zone) for zone in (5, 3)] + [
        fact("/new", zone=1)
    ]
    rows += fact("/seen"), fact("/seen", hour=-WEEK, zone=2)
    assert result("new_scanner_paths", *rows) == [("/new", at(-9), 3, 3, 5)]


def test_scanner_reach_aggregates_spam_paths_across_zones(result):
    rows = (
        fact("/x", 2, -25),
        fact("/x", 1, -24, zone=2),
        fact("/x", 3, country="us"),
        fact("/x", country=""),
        fact(),
    )
    assert result("scanner_reach", *rows) == [("/x", 7, 2, 3, 2, at(-25), at(-1), "US")]


def test_country_spam_share_preserves_raw_country_codes(result):
    rows = (
        fact("/x"),
        fact("/", 5),
        fact("/", 10, status=404),
        fact("/x", 0, country="us"),
        fact("/x", country=""),
    )
    assert result(
        "country_spam_share",
        *rows,
        fact("/x", 99, hour=-MONTH),
        geo_regions=[("us", "Westland")],
    ) == [
        ("", None, 1, 1, 0, 100.0),
        ("US", "Westland", 16, 1, 5, 6.3),
        ("us", "Westland", 0, 0, 0, None),
    ]


def test_daily_trend_zero_fills_missing_days_and_categories(result):
    rows = result("daily_trend", fact("/", 14, hour=-8 * DAY), fact("/", 21))
    assert len(rows) == 3 * 8
    site_metrics = [row[3:] for row in rows if row[1] == "site"]
    assert site_metrics == [
        (14, None, 14),
        *[(0, None, 14)] * 5,
        (0, 2, 14),
        (21, 3, 35),
    ]


def test_monthly_growth_compares_calendar_months(result):
    rows = (
        fact("/", 4, hour=-366 * DAY),
        fact("/", 9, hour=-100 * DAY),
        fact("/", 0, hour=-31 * DAY),
        fact("/", 6),
    )
    assert [row[2:] for row in result("monthly_growth", *rows)] == [
        (date(2023, 1, 1), 4, None, None, None, None),
        (date(2023, 10, 1), 9, None, None, None, None),
        (date(2023, 12, 1), 0, None, None, None, None),
        (date(2024, 1, 1), 6, 0, 4, None, 0.5),
    ]


def test_weekly_seasonality_numbers_days_from_monday(result):
    wednesday_rows = [fact("/", 1, 0), fact("/", 2, -WEEK)]
    sunday_rows = [fact("/", 1, -49), fact("/x", 8, -49, status=404)]
    rows = result("weekly_rhythm", *wednesday_rows, *sunday_rows)
    assert len(rows) == WEEK
    assert [row for row in rows if row[3:] != (0, 0, 0.0)] == [
        (1, 3, 0, 3, 0, 0.75),
        (1, 7, 23, 1, 8, 0.25),
    ]


def test_traffic_spikes_use_four_week_median_as_baseline(result):
    baseline_rows = [
        fact("/x", 21, hour=-day * DAY, zone=zone)
        for day in range(2, 29, 2)
        for zone in (1, 2)
    ]
    today_rows = (
        fact("/b", 20, 0),
        fact("/a", 20, 0),
        fact("/c", 13, 0),
        fact("/x", 52, 0, zone=2),
        fact("/", 49, 0),
    )
    insufficient_history_row = fact("/blog/a", 900, hour=-DAY)
    assert result(
        "traffic_spikes", *baseline_rows, *today_rows, insufficient_history_row
    ) == [(1, "spam", NOW.date(), 53, 10.5, "/a", 20)]


def test_trending_posts_split_weeks_at_cutoff(result):
    rows = [
        fact("/blog/b", 5, hour=1 - WEEK),
        fact("/blog/b", 3, hour=-WEEK),
        fact("/blog/b", 50, hour=-2 * WEEK),
    ]
    rows += (
        fact("/blog/a", 2, hour=3),
        fact("/blog/flat"),
        fact("/blog/flat", 1, -200),
        fact("/blog/c", 9, status=404),
    )
    assert result("trending_posts", *rows) == [
        (1, 1, "/blog/a", 2, 0, 2),
        (1, 2, "/blog/b", 5, 3, 2),
    ]


def test_post_lifecycle_summarizes_successful_requests(result):
    rows = [
        fact("/blog/a", requests, hour)
        for requests, hour in [(4, -241), (1, -74), (1, -73), (4, -1)]
    ]
    assert result("post_lifecycle", *rows, fact("/blog/a", 99, -500, status=404)) == [
        (1, "/blog/a", at(-241), at(-1), 10, 5, at(-74), date(2024, 1, 20), 4)
    ]
