"""Tests that check approximate results against error bounds or held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from edgetally.jobs import scanner_model
from edgetally.operators import forecast, path_families, sampling, sketches
from edgetally.plans import sampling as sampling_plans
from edgetally.plans import scanners as scanner_plans
from edgetally.plans import trends as trend_plans
from edgetally.schemas import PATH_LABELS_SCHEMA
from edgetally.sources.inputs import read_input
from tests.comparing import query_expected, compute_expected, get_sample_folder
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.rows import (
    NOW,
    at,
    make_classified_df,
    fact,
    facts,
    make_df,
    make_request_log_df,
    make_request,
    values,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return get_sample_folder("sf0.01")
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


def test_calibration_matches_reference_iterative_proportional_fitting(spark, folder):
    cells = compute_expected(folder, "calibration_cells").to_pylist()
    fitted = [float(cell["est_requests"]) for cell in cells]
    for margin in ("country", "status") * 20:
        keys = [(cell["zone_id"], cell["d"], cell[margin]) for cell in cells]
        margin_totals = Counter()
        for key, value in zip(keys, fitted):
            margin_totals[key] += value
        for index, (key, cell) in enumerate(zip(keys, cells)):
            if (cell[f"{margin}_target"] or 0) > 0 and margin_totals[key] > 0:
                fitted[index] *= cell[f"{margin}_target"] / margin_totals[key]
    expected = {tuple(cell.values())[:5]: value for cell, value in zip(cells, fitted)}
    actual = {
        row[:5]: row[5]
        for row in values(sampling_plans.calibrate_estimates(spark, folder))
    }
    assert expected and actual == pytest.approx(expected, rel=1e-9)


def test_approx_distinct_path_counts_are_within_five_percent(spark, folder):
    buckets_sql = (
        "unnest([strftime(ts, '%Y-%m-%d'), strftime(ts, '%Y-%m'), 'all']) AS bucket"
    )
    sql = f"SELECT category, bucket, sum(est_requests), count(DISTINCT path) FROM (SELECT *, {buckets_sql} FROM given)"
    exact = sorted(query_expected(folder, "classify", f"{sql} GROUP BY ALL"))
    estimates = values(
        sampling_plans.approx_distinct_paths(spark, folder).drop("granularity")
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_size_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sql = "SELECT zone_id, category, list(bytes ORDER BY bytes) FROM given WHERE bytes IS NOT NULL GROUP BY ALL"
    exact = sorted(query_expected(folder, "unique_requests", sql))
    estimates = values(sampling_plans.approx_response_sizes(spark, folder))
    for (zone, category, hits, *quantiles, max_size), (*key, sizes) in zip(
        estimates, exact, strict=True
    ):
        assert (zone, category, hits, max_size) == (*key, len(sizes), sizes[-1])
        for value, probability in zip(quantiles, (0.5, 0.95, 0.99)):
            assert value in sizes
            assert bisect_left(sizes, value) <= (probability + 0.005) * hits + 1
            assert bisect_right(sizes, value) >= (probability - 0.005) * hits - 1


def assert_heavy_hitters(
    estimates: list[tuple], exact_counts: dict[str, int], limit: int, max_error: float
) -> None:
    estimated_counts = {path: requests for path, _, requests in estimates}
    assert len(estimated_counts) == min(limit, len(exact_counts))
    assert all(
        abs(requests - exact_counts[path]) <= max_error
        for path, requests in estimated_counts.items()
    )
    max_omitted_count = max(
        (
            requests
            for path, requests in exact_counts.items()
            if path not in estimated_counts
        ),
        default=0,
    )
    assert max_omitted_count <= min(map(exact_counts.get, estimated_counts)) + max_error
    assert [
        row[1] for row in sorted(estimates, key=lambda row: (-row[2], row[0]))
    ] == list(range(1, len(estimates) + 1))


def test_top_spam_paths_are_within_error_bound(spark, folder):
    sql = "SELECT path, sum(est_requests) FROM given WHERE category = 'spam' GROUP BY path"
    exact_counts = dict(query_expected(folder, "classify", sql))
    assert_heavy_hitters(
        values(sampling_plans.approx_top_spam(spark, folder)),
        exact_counts,
        50,
        sum(exact_counts.values()) / 10_000,
    )


@pytest.mark.parametrize("heavy_paths", [0, 6])
def test_top_spam_paths_when_cardinality_exceeds_sketch_capacity(heavy_paths):
    paths = [
        f"/heavy-{n % 50}" if n % 50 < heavy_paths else f"/tail-{n}"
        for n in range(45_000)
    ]
    classified_df = make_classified_df(
        *(fact(path, hour=-hour) for hour, path in enumerate(paths))
    ).coalesce(2)
    estimates = values(
        sketches.estimate_top_spam_paths(classified_df, limit=10, counters=200)
    )
    assert_heavy_hitters(estimates, Counter(paths), 10, len(paths) / 200)


def test_resampling_keeps_about_fifty_unchanged_rows_per_zone_day(spark, folder):
    sampled_df = sampling_plans.resample_log(spark, folder)
    original_df = read_input(spark, folder, "request_log")
    sampled_rows = values(sampled_df)
    original_by_id = {row[0]: row for row in values(original_df)}
    assert sampled_rows == values(
        sampling.resample_log(original_df.repartition(5, "path"))
    )
    assert sampled_rows == values(sampling.resample_log(original_df, busiest_days=2))
    original_counts = Counter(
        (row[1], row[2].date()) for row in original_by_id.values()
    )
    for request_id, zone, ts, *other_values, size, factor, interval in sampled_rows:
        original_row = original_by_id.pop(request_id)
        assert (zone, ts, *other_values, size) == (
            *original_row[1:3],
            *original_row[4:7],
            original_row[8],
        )
        assert (factor, interval) == (
            math.ceil(original_counts[zone, ts.date()] / 50),
            (original_row[7] or 1) * factor,
        )
    sampled_counts = Counter((row[1], row[2].date()) for row in sampled_rows)
    for zone_day, size in original_counts.items():
        expected_count = size / math.ceil(size / 50)
        assert abs(sampled_counts[zone_day] - expected_count) <= (
            6 * math.sqrt(expected_count) if size > 50 else 0
        )


def test_resampling_twice_is_unbiased():
    sampled_df = sampling.resample_log(
        make_request_log_df(
            *(make_request(request_id, at(-1)) for request_id in range(40_000))
        ),
        10_000,
    )
    resampled_df = sampling.resample_log(sampled_df.drop("factor"), 2_600)
    assert resampled_df.agg(F.sum("sample_interval")).first()[0] == pytest.approx(
        40_000, rel=0.1
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark):
    errors = (
        trend_plans.forecast_errors(spark, get_sample_folder("sf0.01"))
        .filter("category = 'all'")
        .first()
    )
    assert errors.days >= 150 and errors.ratio < 0.95


def test_forecast_captures_weekly_seasonality_and_ignores_spikes_and_future_data():
    def make_daily_fact(zone: int, day_offset: int, requests: int) -> tuple:
        return fact(requests=requests, hour=24 * day_offset, zone=zone)

    history = [
        *(
            make_daily_fact(1, day_offset, 100 if day_offset % 7 < 5 else 10)
            for day_offset in range(-40, 0)
        ),
        *(
            make_daily_fact(2, day_offset, 5000 if day_offset == -3 else 20)
            for day_offset in range(-40, 0)
        ),
        make_daily_fact(3, -1, 8),
        make_daily_fact(4, -500, 8),
    ]
    future_rows = [make_daily_fact(zone, 2, 777) for zone in range(1, 6)]
    forecast_rows = values(
        forecast.forecast_week(make_classified_df(*history, *future_rows), NOW.date())
    )
    assert [row[3] for row in forecast_rows] == [100] * 5 + [10] * 2 + [20] * 7 + [
        8
    ] * 7 + [0] * 7
    assert forecast_rows[2] == (
        1,
        "site",
        NOW.date() + timedelta(days=2),
        100,
        777,
        100,
    )


@pytest.mark.parametrize(
    ("size", "labels", "accuracy"), [("sf0.01", 100, 0.8), ("sf0.1", 1000, 0.93)]
)
def test_scanner_model_is_at_least_as_accurate_as_rules_on_held_out_paths(
    spark, size, labels, accuracy
):
    holdout_metrics = scanner_plans.scanner_model_accuracy(
        spark, get_sample_folder(size)
    ).first()
    assert holdout_metrics.labels >= labels
    assert holdout_metrics.model_accuracy >= max(
        accuracy, holdout_metrics.rules_accuracy
    )


def test_future_labels_do_not_leak_into_training(tmp_path):
    training_labels = [
        (1, "/x9.php", True, at(-5)),
        (2, "/blog/tea/", False, at(-5)),
        (3, "/skipped", None, at(-5)),
    ]
    labels_df = make_df(
        PATH_LABELS_SCHEMA,
        [*training_labels, (4, "/x9.php", False, NOW), (5, "/late", True, at(1))],
    )
    archive_df = facts(fact(""), fact("/🚀\n" * 2000))
    scores = []
    for model_name, training_df in (
        ("early", make_df(PATH_LABELS_SCHEMA, training_labels)),
        ("all", labels_df),
    ):
        scanner_model.train(training_df, NOW, f"{tmp_path}/{model_name}")
        scores.append(
            values(
                scanner_model.score_paths(
                    archive_df, labels_df, f"{tmp_path}/{model_name}"
                )
            )
        )
    assert [row[3] for row in scores[0]] == pytest.approx([row[3] for row in scores[1]])
    assert {row[0]: row[4] for row in scores[1] if row[2]} == {
        "/x9.php": True,
        "/blog/tea/": False,
    }
    assert len(scores[1]) == 6 and all(0 <= row[3] <= 1 for row in scores[1])


def test_paths_are_assigned_to_most_specific_frequent_family():
    families = {
        "/tmp/{name}.php": [f"/tmp/k{n}x.php" for n in range(6)],
        "/cgi/bin/*": [
            "/cgi/bin/a.pl",
            "/cgi/bin/b/c",
            "/cgi/bin/",
            "/cgi/bin/.x",
            "/cgi/bin/7",
        ],
        "/{name}/{n}.zip": [f"/site-{n}/{n}.zip" for n in range(5)],
        "*": ["🚀", "/tmp\n"],
    }
    classified_df = make_classified_df(
        fact("/blog/not-spam"),
        *(fact(path) for paths in families.values() for path in paths),
    )
    assigned_df = path_families.assign_path_families(classified_df)
    assert values(assigned_df, "family", "path") == sorted(
        (name, path) for name in families for path in families[name]
    )
    summary_rows = values(
        path_families.summarize_families(assigned_df), "family", "paths"
    )
    assert summary_rows == sorted(
        (name, len(paths)) for name, paths in families.items()
    )
