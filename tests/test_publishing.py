"""Tests for views, exports, snapshots and migrations."""

import time
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import inline

from edgetally.functions.categories import Rule
from edgetally.jobs import collect, exports, migrations, snapshot, views
from edgetally.jobs.live_views import LiveViews
from edgetally.jobs.migrations import STANDARD_MIGRATIONS, Migration
from edgetally.operators import dashboard
from edgetally.schemas import FACT_COLUMNS
from edgetally.sources.archive import import_facts, read_archive, replace_window
from edgetally.sources.table import Table
from tests.odd_tables import generate_edge_case_rows
from tests.rows import (
    NOW,
    at,
    make_response_body,
    make_chunk,
    make_classified_df,
    fact,
    facts,
    make_df,
    make_sampled_group,
    sort_rows,
    make_landed_df,
    values,
    zones,
)

NEWS_AS_BLOG_RULES = [Rule("prefix", "/news/", "blog")]


def test_rule_changes_reclassify_without_rewriting_files(spark, location):
    import_facts(facts(fact("/news/a", 5), fact("/blog/b", 2)), location)
    archive = read_archive(spark, location)
    query = "SELECT path FROM v_top_blog_30d WHERE zone_id = :zone"
    assert values(views.run_sql(archive, query, NOW, {"zone": 1})) == [("/blog/b",)]
    assert values(
        views.run_sql(archive, query, NOW, {"zone": 1}, NEWS_AS_BLOG_RULES)
    ) == [("/news/a",)]
    assert spark.table("v_classified").columns == [*FACT_COLUMNS, "category"]
    assert read_archive(spark, location).inputFiles() == archive.inputFiles()


def test_live_views_refresh_on_load_and_clock_change(spark, location):
    def query_recent_posts() -> list[tuple]:
        return values(reader_session.sql("SELECT path FROM v_top_blog_30d"))

    reader_session = spark.newSession()
    current_hour = (datetime.now(UTC) - NOW).total_seconds() // 3600
    archive = import_facts(facts(fact("/blog/old")), location)
    with LiveViews(reader_session, location, poll_seconds=3600) as live_views:
        assert query_recent_posts() == []
        collect.load_landed(
            archive,
            make_landed_df(
                make_chunk(
                    1,
                    current_hour,
                    current_hour + 1,
                    make_response_body(make_sampled_group(current_hour, "/blog/new")),
                )
            ),
        )
        assert query_recent_posts() == [("/blog/new",)]
        live_views.set_clock(NOW)
        one_day_df = live_views.sql(
            "SELECT path FROM v_top_blog_30d", window=(at(-24), NOW)
        )
        assert (values(one_day_df), len(one_day_df.inputFiles())) == (
            [("/blog/old",)],
            1,
        )
        assert query_recent_posts() == [("/blog/new",), ("/blog/old",)]


@pytest.mark.parametrize("poll_seconds", [0.05, 3600])
def test_live_views_detect_writes_from_other_processes(
    spark, location, monkeypatch, poll_seconds
):
    reader_session = spark.newSession()
    archive = import_facts(facts(), location)
    with LiveViews(reader_session, location, poll_seconds=poll_seconds) as live_views:
        # Simulate a write from another process, which would not notify this process's listeners.
        monkeypatch.setattr("edgetally.sources.versions.PUBLISH_LISTENERS", [])
        archive.write(facts(fact()))
        run_query = reader_session.sql if poll_seconds < 1 else live_views.sql
        deadline = time.monotonic() + 60
        while values(run_query("SELECT * FROM requests_hourly")) != [fact()]:
            assert time.monotonic() < deadline


@pytest.mark.parametrize(
    ("period", "chosen", "shown"),
    [
        ("day", "month", "hour"),
        ("quarter", "hour", "day"),
        ("year", "hour", "month"),
        ("week", "hour", "hour"),
    ],
)
def test_granularity_falls_back(period, chosen, shown):
    assert exports.resolve_granularity(period, chosen) == shown


def test_export_replaces_previous_version_atomically(
    spark, location, stop_before_publishing
):
    def read_exported_posts() -> list[tuple]:
        return values(
            exports.read_reports(spark, location)["top_blog"], "period", "path"
        )

    special_char_path = '/blog/"\n\\🚀 '
    with pytest.raises(ValueError, match="unknown period"):
        exports.export_reports(make_classified_df(), None, location, NOW, "fortnight")
    exports.export_reports(make_classified_df(fact("/blog/old")), None, location, NOW)
    stop_before_publishing(location)
    with pytest.raises(InterruptedError):
        exports.export_reports(
            make_classified_df(fact(special_char_path)), None, location, NOW
        )
    assert read_exported_posts() == [("week", "/blog/old")]

    exports.export_reports(
        make_classified_df(fact(special_char_path)), None, location, NOW, "day", "month"
    )
    reports = exports.read_reports(spark, location)
    assert read_exported_posts() == [("day", special_char_path)]
    assert values(reports["traffic"], "granularity") == [("hour",)]
    assert values(reports["health"], "until") == [(at(-1),)]


def test_static_document_lookup(spark, location):
    classified_df = make_classified_df(
        fact("/blog/a", 2, zone=-3), fact("/blog/b", 5, hour=-30, zone=-3)
    )
    exports.export_static_dashboard(
        classified_df, zones(1, 2, 4), location, NOW, zones_per_shard=1
    )
    document = exports.find_document(spark, location, -3, "week", "day")
    assert [post["path"] for post in document["top_blog"]] == ["/blog/b", "/blog/a"]
    assert [point["total"] for point in document["traffic"]] == [5, 2]
    empty_document = exports.find_document(spark, location, 2, "all", "hour")
    assert (
        empty_document["summary"],
        empty_document["traffic"],
        empty_document["health"]["rows"],
    ) == ([], [], 0)
    assert exports.find_document(spark, location, 3, "week", "day") is None
    assert exports.find_document(spark, location, 5, "week", "day") is None


def test_static_documents_match_dashboard_datasets(spark, location):
    classified_df = make_classified_df(*generate_edge_case_rows()["requests_hourly"])
    now = at(-2.5)
    exports.export_static_dashboard(classified_df, zones(99), location, now)
    documents_df = exports.read_documents(spark, location)
    choices_df = make_df("period string, granularity string", exports.CHOICES)
    datasets = {
        "summary": dashboard.summary(classified_df, now).join(choices_df, "period"),
        "traffic": dashboard.traffic(classified_df, now).join(
            choices_df, choices_df.columns
        ),
        "top_blog": dashboard.top_posts(classified_df, now).join(choices_df, "period"),
        "top_countries": dashboard.top_countries(classified_df, now).join(
            choices_df, "period"
        ),
    }
    for name, expected_df in datasets.items():
        assert values(
            documents_df.select("zone_id", *choices_df.columns, inline(name)),
            *expected_df.columns,
        ) == values(expected_df)
    assert set(values(documents_df, "zone_id", "health.*")) == set(
        values(dashboard.compute_health(classified_df, zones(99)))
    )


def test_snapshot_restores_rows_rules_and_migrations(spark, tmp_path, location):
    archive = import_facts(facts(fact("/news/é\n", 5), fact("", hour=-900)), location)
    migrations.migrate(archive)
    backup_dir = f"{tmp_path}/backups"
    snapshot_dir = snapshot.back_up(archive, backup_dir, NOW, NEWS_AS_BLOG_RULES)
    assert snapshot_dir.endswith("/20240131-000000")
    with pytest.raises(FileExistsError):
        snapshot.take_snapshot(facts(), backup_dir, NOW)

    saved_snapshot = snapshot.open_snapshot(spark, snapshot_dir)
    snapshot.restore_views(saved_snapshot)
    assert values(spark.table("v_top_blog_30d"), "path") == [("/news/é\n",)]
    restored = snapshot.restore_archive(saved_snapshot, f"{tmp_path}/restored")
    assert (restored.schema, values(restored.read())) == (
        archive.schema,
        values(archive.read()),
    )
    assert migrations.migrate(restored) == []
    with pytest.raises(FileExistsError):
        snapshot.restore_archive(saved_snapshot, location)
    with pytest.raises(FileNotFoundError):
        snapshot.open_snapshot(spark, backup_dir)


def test_restored_archive_preserves_run_precedence_and_rejected_runs(
    spark, tmp_path, location
):
    archive = import_facts(facts(), location)
    collect.load_landed(
        archive,
        make_landed_df(
            make_chunk(9, -4, 0, make_response_body(make_sampled_group(count=900))),
            make_chunk(8, -4, 0, ""),
        ),
    )
    saved_snapshot = snapshot.open_snapshot(
        spark, snapshot.back_up(archive, f"{tmp_path}/backups", NOW)
    )
    restored = snapshot.restore_archive(saved_snapshot, f"{tmp_path}/restored")
    collect.load_landed(
        restored,
        make_landed_df(
            make_chunk(
                3,
                -5,
                0,
                make_response_body(
                    make_sampled_group(count=3),
                    make_sampled_group(-2),
                    make_sampled_group(-5),
                ),
            )
        ),
    )
    assert values(restored.read(), "ts", "count") == [(at(-5), 1), (at(-1), 900)]
    assert values(
        collect.rejected_runs(spark, restored.location), "run_seq", "outcome"
    ) == [(8, "bad_response")]


def test_migrations_apply_once_and_are_backward_compatible(
    spark, location, stop_before_publishing
):
    archive = import_facts(facts(fact(hour=-900, interval=2.5, size=10)), location)
    assert migrations.migrate(archive, STANDARD_MIGRATIONS[:1]) == [
        STANDARD_MIGRATIONS[0]
    ]
    stop_before_publishing(location)
    with pytest.raises(InterruptedError):
        migrations.migrate(archive)
    assert "visits" not in read_archive(spark, location).columns
    assert migrations.migrate(Table.open(spark, location)) == [STANDARD_MIGRATIONS[1]]
    assert read_archive(spark, location).inputFiles() == archive.read().inputFiles()

    archive = replace_window(facts(fact(interval=2.0, size=4)), location, at(-1), NOW)
    assert values(archive.read(), "est_bytes", "visits") == [(8, None), (25, None)]
    for invalid_migration in (
        Migration(4, "skipped", "int"),
        Migration(3, "Bytes", "int"),
    ):
        with pytest.raises(ValueError, match="migration"):
            migrations.migrate(archive, [*STANDARD_MIGRATIONS, invalid_migration])


def test_recompute_updates_only_estimates_and_is_idempotent(location):
    archive = import_facts(
        facts(fact("/a", 3, interval=2.5), fact("/b", 4, count=4, interval=0.0)),
        location,
    )
    changed_df = migrations.recompute_estimates(archive.read(), archive)
    assert values(changed_df, "path", "old_estimate", "new_estimate") == [("/a", 3, 2)]
    assert values(archive.read()) == sort_rows(
        [fact("/a", 2, interval=2.5), fact("/b", 4, count=4, interval=0.0)]
    )
    assert migrations.recompute_estimates(archive.read(), archive).isEmpty()
