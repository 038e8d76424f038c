"""End-to-end CLI tests, from ingesting landed responses to restoring a backup."""

import json

import pytest

from edgetally import cli
from edgetally.jobs.exports import read_reports
from edgetally.sources.json_lines import append_json
from edgetally.sources.landing import get_attempt_folder
from edgetally.sources.service import TOKEN_VARIABLE
from edgetally.sources.table import Table
from edgetally.sources.versions import NotPublishedError
from tests.comparing import get_sample_folder
from tests.rows import (
    NOW,
    make_response_body,
    make_chunk,
    fact,
    make_sampled_group,
    make_landed_df,
    values,
    zones,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        cli.execute(
            spark.newSession(), cli.build_parser().parse_args(list(map(str, args)))
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def landing(tmp_path) -> str:
    responses = make_landed_df(
        make_chunk(1, -4, 0, make_response_body(make_sampled_group(path="/news/a"))),
        make_chunk(2, -4, 0, ""),
    )
    append_json(responses, get_attempt_folder(f"{tmp_path}/landing", NOW))
    return f"{tmp_path}/landing"


def test_collect_query_export_back_up_and_restore(
    spark, run, tmp_path, landing, location
):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps([{"match_kind": "prefix", "pattern": "/news/", "category": "blog"}])
    )
    zones(1, 2).write.parquet(f"{tmp_path}/zones")
    common_args = (
        "--archive",
        location,
        "--rules",
        rules_path,
        "--as-of",
        "2024-01-31",
    )

    with pytest.raises(NotPublishedError):
        run("sql", "SELECT 1", *common_args)
    assert "1 runs accepted and 1 rejected" in run(
        "collect", "--landing", landing, "--archive", location
    )
    assert "bad_response" in run("rejected", "--archive", location)
    assert "/news/a" in run("sql", "SELECT path FROM v_top_blog_30d", *common_args)
    run(
        "export", *common_args, "--zones", tmp_path / "zones", "--to", tmp_path / "site"
    )
    assert values(
        read_reports(spark, f"{tmp_path}/site")["health"], "zone_id", "rows"
    ) == [(1, 1), (2, 0)]

    assert "est_bytes" in run("migrate", "--archive", location)
    superseded = run("superseded", "--input", location)
    assert (
        "last_day=2024-01-30" in superseded
        and "0000000002.json" in superseded
        and "0000000003.json" not in superseded
    )
    backup_path = run("snapshot", *common_args, "--to", tmp_path / "backups").strip()
    run("restore", "--input", backup_path, "--archive", tmp_path / "copy")
    assert values(Table.open(spark, f"{tmp_path}/copy").read()) == values(
        Table.open(spark, location).read()
    )


def test_probe_backfill_fetch_ingest_and_repair(
    spark, run, tmp_path, location, monkeypatch
):
    def stub_service(*groups: dict) -> tuple:
        """Stub the endpoint with a ``file:`` URL that serves a fixed response, and return the CLI arguments."""
        (tmp_path / "answer").write_text(make_response_body(*groups))
        return (
            "--endpoint",
            (tmp_path / "answer").as_uri(),
            "--zones",
            tmp_path / "zones",
            "--connections",
            1,
        )

    # Use a dummy API token.
    monkeypatch.setitem(spark.sparkContext.environment, TOKEN_VARIABLE, "made-up")
    zones(1).write.parquet(f"{tmp_path}/zones")
    storage_args = ("--landing", tmp_path / "landing", "--archive", location)

    run("create", "--archive", location, "--gigabytes-per-year", 100_000)
    assert " ok|" in run(
        "probe", *stub_service(make_sampled_group()), "--landing", tmp_path / "probes"
    )
    assert "1 runs accepted" in run(
        "backfill",
        *stub_service(),
        *storage_args,
        "--hours",
        720,
        "--as-of",
        "2024-01-30",
    )
    run(
        "fetch",
        *stub_service(make_sampled_group()),
        "--landing",
        tmp_path / "landing",
        "--as-of",
        "2024-01-31T00:03",
    )
    run("stream", "ingest", "--input", tmp_path / "landing", "--to", location)
    report = run(
        "repair", *stub_service(), *storage_args, "--as-of", "2024-01-31T00:20"
    )
    assert "0 rows fetched from 2024-01-30 00:00 to 2024-01-30 20:00 UTC" in report
    assert values(Table.open(spark, location).read()) == [fact()]


def test_user_error_is_reported_on_one_line(spark, location, monkeypatch):
    monkeypatch.setattr(cli, "build_session", spark.newSession)
    with pytest.raises(SystemExit, match=r"\Aerror: .*request_log\.parquet.*\Z"):
        cli.main(["plan", "late_arrivals", "--input", location])


def test_stream_reads_landed_json(spark, run, landing, location):
    run("stream", "collector-status", "--input", landing, "--to", location)
    assert values(Table.open(spark, location).read(), "zone_id", "failures") == [(1, 0)]


def test_plan_runs_by_name_with_as_of_time(spark, run, location):
    assert "freshness" in run("plans")
    run(
        "plan",
        "freshness",
        "--input",
        get_sample_folder("sf0.001"),
        "--as-of",
        "2025-01-01",
        "--output",
        location,
    )
    assert set(values(spark.read.parquet(location), "status")) == {("dead",)}


def test_plans_use_live_archive_landing_folder_and_rules(
    spark, run, tmp_path, location
):
    append_json(
        make_landed_df(
            make_chunk(1, -4, 0, make_response_body(make_sampled_group(path="/blog/a")))
        ),
        f"{tmp_path}/landed_responses.json",
    )
    run(
        "collect",
        "--landing",
        tmp_path / "landed_responses.json",
        "--archive",
        tmp_path / "archive",
    )
    assert "accepted" in run("plan", "audit_runs", "--input", tmp_path)
    assert "/blog/a" in run(
        "plan", "top_blog_30d", "--input", tmp_path, "--as-of", "2024-01-31"
    )
    assert "/blog/a" not in run("plan", "top_blog_30d", "--input", tmp_path)

    (tmp_path / "rules.json").write_text(
        json.dumps([{"match_kind": "suffix", "pattern": "/a", "category": "own"}])
    )
    run("plan", "classify", "--input", tmp_path, "--output", location)
    assert values(spark.read.parquet(location)) == [(*fact("/blog/a"), "own")]
