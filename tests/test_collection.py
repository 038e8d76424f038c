"""Tests for fetching, landing and loading responses, and for updating the derived tables."""

import io
import json
import urllib.error
import urllib.request
import uuid
from functools import partial
from pathlib import Path

import pytest

from edgetally.jobs import backfill, collect, derived, fallback
from edgetally.jobs.migrations import Migration, migrate
from edgetally.limits import GROUP_CAP
from edgetally.operators import probes as probing
from edgetally.operators.reports import classify
from edgetally.plans.collection import fetch_live_window
from edgetally.schemas import COLLECTOR_RUNS_SCHEMA, SAMPLED_DATASET, TOTALS_DATASET
from edgetally.sources import landing, service
from edgetally.sources.archive import (
    get_collected_metrics,
    open_hour_owners,
    import_facts,
    choose_layout,
    open_archive,
)
from edgetally.sources.json_lines import append_json
from edgetally.sources.table import Table
from tests import rows
from tests.odd_tables import write_tables
from tests.rows import (
    NOW,
    at,
    make_response_body,
    make_chunk,
    fact,
    facts,
    make_df,
    make_sampled_group,
    sort_rows,
    make_landed_df,
    values,
    zones,
)


def fake_service(
    journal_dir: Path,
    unreachable: str = "",
    template: str = make_response_body(make_sampled_group("SINCE")),
) -> service.Transport:
    """Return a fake transport that logs each request to ``journal_dir`` and responds with one group in the window's first hour."""
    journal_dir.mkdir()

    def transport(payload: str) -> str:
        (journal_dir / uuid.uuid4().hex).write_text(payload)
        variables = json.loads(payload)["variables"]
        if f"{variables['zone']} {variables['since']}" == unreachable:
            raise TimeoutError
        return template.replace("SINCE", variables["since"])

    return transport


def test_collect_overwrites_whole_hours_and_returns_load_report(
    spark, tmp_path, location, stop_before_publishing, caplog
):
    landing_dir = str(tmp_path / "landing")
    unchanged_rows = [fact(hour=-5, requests=77), fact(zone=2)]
    import_facts(
        facts(*unchanged_rows, fact("/gone", hour=-4), fact("/gone", hour=-1)), location
    )
    landed_df = make_landed_df(
        make_chunk(
            2, -2, 0, make_response_body(make_sampled_group(-2, "/later", count=3))
        ),
        make_chunk(
            1,
            -4,
            0,
            make_response_body(
                make_sampled_group(-3, "/kept"), make_sampled_group(-1, "/overruled")
            ),
            landed=5,
        ),
        make_chunk(
            3,
            -4,
            0,
            make_response_body(make_sampled_group(), make_sampled_group()),
            zone=2,
        ),
    )
    append_json(landed_df.union(landed_df), landing_dir)

    stop_before_publishing(location)
    with pytest.raises(InterruptedError):
        collect.collect(spark, landing_dir, location)
    for expected_run_stats in [(2, 1, 2, 3, at(-4), at(0)), (0, 0, 0, 0, None, None)]:
        report = collect.collect(spark, landing_dir, location, group_cap=2)
        loaded_rows = [fact("/kept", hour=-3), fact("/later", 3, hour=-2, count=3)]
        assert values(Table.open(spark, location).read()) == sort_rows(
            [*unchanged_rows, *loaded_rows]
        )
        assert report == collect.LoadReport(*expected_run_stats, 4, at(-5), at(-1))
        assert values(collect.rejected_runs(spark, location), "run_seq", "outcome") == [
            (3, "duplicate_key")
        ]
    assert "hit the group cap" in caplog.text


def test_incremental_collect_reads_only_new_files_and_resumes_incomplete_runs(
    spark, tmp_path, location, monkeypatch
):
    landing_dir = str(tmp_path / "a landing%")
    store_calls = []
    original_store_chunks = collect.store_chunks

    def store_chunks_spy(responses_df, *args):
        store_calls.append(
            (
                len(responses_df.select("file").distinct().collect()),
                values(responses_df, "run_seq"),
            )
        )
        return original_store_chunks(responses_df, *args)

    def land_and_collect(*chunks: tuple) -> tuple[int, int]:
        append_json(make_landed_df(*chunks).coalesce(1), landing_dir)
        report = collect.collect(spark, landing_dir, location)
        return report.accepted_runs, report.rejected_runs

    monkeypatch.setattr(collect, "store_chunks", store_chunks_spy)
    complete_run_chunk = make_chunk(1, -4, 0, make_response_body(make_sampled_group()))
    partial_run_chunk = make_chunk(
        3, -54, -30, make_response_body(make_sampled_group(-54)), total=2
    )
    assert land_and_collect(
        complete_run_chunk, make_chunk(2, -4, 0, "<html>"), partial_run_chunk
    ) == (1, 2)
    assert land_and_collect(
        complete_run_chunk, make_chunk(4, -8, -4, make_response_body())
    ) == (1, 0)
    assert land_and_collect(
        make_chunk(3, -30, -24, make_response_body(make_sampled_group(-25)), total=2)
    ) == (1, 0)
    assert land_and_collect(partial_run_chunk) == (0, 0)
    assert store_calls == [
        (1, [(1,), (2,), (3,)]),
        (1, [(4,)]),
        (2, [(3,), (3,)]),
        (0, []),
    ]
    assert values(Table.open(spark, location).read()) == [
        fact(hour=hour) for hour in (-54, -25, -1)
    ]
    assert values(collect.rejected_runs(spark, location), "run_seq") == [(2,)]


def test_load_into_large_layout_rewrites_only_affected_hours(location):
    archive = import_facts(
        facts(*(fact(hour=hour) for hour in range(-10, 0))),
        location,
        choose_layout(10**12),
    )
    files_before = set(archive.read().inputFiles())
    collect.load_landed(
        archive,
        make_landed_df(
            make_chunk(
                1,
                -4,
                0,
                make_response_body(
                    *(make_sampled_group(hour, "/new") for hour in range(-4, 0))
                ),
            )
        ),
    )
    files_after = set(archive.read().inputFiles())
    assert (len(files_before & files_after), len(files_after - files_before)) == (6, 4)


def test_single_hour_chunk_at_cap_is_flagged_although_refetch_cannot_help(
    spark, location
):
    archive = open_archive(spark, location)
    capped_chunks_df = rows.make_chunks_df(
        make_chunk(1, -1, 0, make_response_body(make_sampled_group())),
        make_chunk(2, -3, -1, make_response_body(make_sampled_group(-3))),
    )
    collect.load_chunks(archive, capped_chunks_df, group_cap=1)
    assert values(open_hour_owners(archive).read(), "at_cap", "cut_short") == [
        (True, False),
        (True, True),
        (True, True),
    ]


def test_migrated_metric_is_requested_parsed_and_stored(tmp_path, location):
    def make_group_with_visits(path: str, visits: object) -> dict:
        return make_sampled_group(path=path) | {"sum": {"visits": visits}}

    archive = import_facts(facts(fact("/old", hour=-9)), location)
    migrate(archive)
    source = service.live_source(
        fake_service(tmp_path / "journal"), zones(1), 1, get_collected_metrics(archive)
    )
    backfill.backfill(archive, zones(1), source, str(tmp_path / "landing"), at(-4))
    assert (
        "sum{edgeResponseBytes visits}"
        in next((tmp_path / "journal").iterdir()).read_text()
    )

    collect.load_landed(
        archive,
        make_landed_df(
            make_chunk(
                1,
                -4,
                0,
                make_response_body(
                    *map(make_group_with_visits, "abcd", [0, "7", 2.0, "many"])
                ),
            )
        ),
    )
    stored_rows = values(archive.read(), "path", "visits")
    assert stored_rows == [
        ("/", None),
        ("/old", None),
        ("a", 0),
        ("b", 7),
        ("c", 2),
        ("d", None),
    ]
    for field in ("sum", "count.more", "sum.visits> --"):
        with pytest.raises(ValueError, match="cannot be a number"):
            Migration(3, "faulty", "bigint", field=field)


def test_fallback_totals_are_used_only_for_hours_without_sampled_rows(spark, location):
    import_facts(facts(fact(requests=4)), location)
    breakdowns = [("US", 2), (None, None), ("US", 3)], [(200, None)]
    older_probe = rows.make_totals_probe(
        1, rows.make_totals_group(-2, 99, [("FR", 99)])
    )
    newer_probe = rows.make_totals_probe(
        2,
        rows.make_totals_group(-1, 50),
        rows.make_totals_group(-2, None, *breakdowns, bytes=8),
    )
    failed_probe = (
        3,
        1,
        TOTALS_DATASET,
        at(-24),
        NOW,
        make_response_body(errors=[{"message": "slow down"}]),
    )
    for batch in ([newer_probe, failed_probe], [older_probe, failed_probe]):
        fallback.load_fallback(location, rows.probes(*batch))
    assert values(
        fallback.read_totals_with_fallback(spark, location).drop("zone_id")
    ) == [
        (at(-2), "country", "", "fallback", None, None),
        (at(-2), "country", "US", "fallback", 5, None),
        (at(-2), "status", "200", "fallback", None, None),
        (at(-2), "total", "", "fallback", None, 8),
        (at(-1), "country", "US", "sampled", 4, None),
        (at(-1), "status", "200", "sampled", 4, None),
        (at(-1), "total", "", "sampled", 4, 100),
    ]
    assert values(
        fallback.read_failed_requests(spark, location), "probe_id", "messages"
    ) == [(3, "slow down")]
    assert values(Table.open(spark, location).read()) == [fact(requests=4)]


def test_long_fallback_window_is_chunked_and_failed_chunks_are_retried(
    spark, tmp_path, location
):
    template = make_response_body(
        rows.make_totals_group(0, 1), dataset=TOTALS_DATASET
    ).replace(rows.format_api_timestamp(0), "SINCE")

    def attempt(journal_name: str, unreachable: str = "") -> tuple[int, int]:
        source = partial(
            service.send_probes,
            fake_service(tmp_path / journal_name, unreachable, template),
            zones=zones(1),
        )
        fallback.collect_fallback(
            location, zones(1), source, str(tmp_path / "landing"), NOW, hours=60
        )
        return (
            len(list((tmp_path / journal_name).iterdir())),
            fallback.read_failed_requests(spark, location).count(),
        )

    assert attempt("first", unreachable=f"1 {rows.format_api_timestamp(-36)}") == (3, 1)
    assert attempt("second") == (1, 0)
    assert values(fallback.read_totals_with_fallback(spark, location), "ts") == [
        (at(-60),),
        (at(-36),),
        (at(-12),),
    ]


def test_backfill_run_loads_atomically(spark, location):
    runs_df = make_df(
        COLLECTOR_RUNS_SCHEMA,
        [
            (run_seq, 1, NOW, 4 if run_seq == 5 else 30, None, None)
            for run_seq in range(1, 6)
        ],
    )
    landed_df = make_landed_df(
        make_chunk(1, -30, -6, make_response_body(make_sampled_group(-30)), total=2),
        make_chunk(1, -6, 0, make_response_body(), total=2),
        make_chunk(2, -30, -6, make_response_body(), total=2),
        make_chunk(3, -30, -24, make_response_body(), total=2),
        make_chunk(3, -24, 0, make_response_body(), total=2),
        make_chunk(5, -4, 0, make_response_body(make_sampled_group())),
    )
    archive = open_archive(spark, location)
    backfill.load_backfills(archive, runs_df, landed_df)
    assert values(archive.read()) == [fact(hour=-30)]
    assert values(collect.rejected_runs(spark, location), "run_seq", "outcome") == [
        (2, "incomplete"),
        (3, "wrong_chunks"),
        (4, "not_landed"),
    ]


def test_backfill_rerun_requests_only_missing_chunks(spark, tmp_path, location):
    archive = open_archive(spark, location)
    zones_df = zones(1, 2)

    def attempt(journal_name: str, unreachable: str = "") -> tuple[int, int]:
        source = service.live_source(
            fake_service(tmp_path / journal_name, unreachable), zones_df, connections=2
        )
        report = backfill.backfill(
            archive, zones_df, source, str(tmp_path / "landing"), NOW, hours=50
        )
        return len(list((tmp_path / journal_name).iterdir())), report.accepted_runs

    assert attempt("first", unreachable="2 2024-01-30T22:00:00Z") == (6, 1)
    assert attempt("second") == (1, 2)
    assert values(archive.read()) == [
        fact(zone=zone, hour=hour) for zone in (1, 2) for hour in (-50, -26, -2)
    ]
    assert collect.rejected_runs(spark, location).isEmpty()


def test_repair_fetches_missing_and_truncated_hours_once(spark, tmp_path, location):
    landing_dir = str(tmp_path / "landing")
    zones_df = zones(1)
    import_facts(
        facts(*(fact("/old", hour=hour) for hour in range(-720, -30))), location
    )
    append_json(
        make_landed_df(
            make_chunk(
                1,
                -2,
                0,
                make_response_body(
                    *(make_sampled_group(path=f"/{n}") for n in range(GROUP_CAP))
                ),
            )
        ),
        landing_dir,
    )
    collect.collect(spark, landing_dir, location)

    def repair_and_get_request_starts(minute: int) -> list[str]:
        journal_dir = tmp_path / f"journal-{minute}"
        source = service.live_source(fake_service(journal_dir), zones_df, connections=2)
        report = backfill.repair(
            Table.open(spark, location),
            zones_df,
            source,
            landing_dir,
            at(minutes=minute),
        )
        assert report.archive_rows == 690 + 4
        return sorted(
            json.loads(file.read_text())["variables"]["since"]
            for file in journal_dir.iterdir()
        )

    assert repair_and_get_request_starts(1) == [
        rows.format_api_timestamp(hour) for hour in (-30, -6, -2, -1)
    ]
    assert repair_and_get_request_starts(2) == []
    assert landing.read_landed(spark, landing_dir).count() == 5


def test_loading_same_or_older_run_rewrites_no_files(spark, tmp_path, location):
    def load_and_list_files(landing_name: str, run_seq: int, path: str) -> list[str]:
        append_json(
            make_landed_df(
                make_chunk(
                    run_seq, -4, 0, make_response_body(make_sampled_group(path=path))
                )
            ),
            f"{tmp_path}/{landing_name}",
        )
        collect.collect(spark, f"{tmp_path}/{landing_name}", location)
        return Table.open(spark, location).read().inputFiles()

    initial_files = load_and_list_files("first", 2, "/newer")
    assert (
        load_and_list_files("again", 2, "/newer")
        == load_and_list_files("late", 1, "/older")
        == initial_files
    )
    assert values(Table.open(spark, location).read()) == [fact("/newer")]

    import_facts(facts(fact("/imported")), location)
    load_and_list_files("after the import", 1, "/older")
    assert values(Table.open(spark, location).read()) == [fact("/older")]


def test_landing_preserves_raw_response_bodies(location):
    bodies = [None, "", " ", '{"cut', "a\r\nb\x00 🚀\\", "x" * 3_000_000]
    recorded_df = make_landed_df(
        *(
            make_chunk(run_seq, -4.000001, 0, body)
            for run_seq, body in enumerate(bodies)
        )
    )
    planned_df = recorded_df.union(make_landed_df(make_chunk(99, -4, 0, None))).drop(
        "landed_at", "body"
    )
    landed_df = landing.fetch_chunks(
        planned_df, landing.recorded_source(recorded_df.union(recorded_df)), location
    )
    assert values(
        landing.with_responses(planned_df, landed_df), "run_seq", "answered", "body"
    ) == [
        *((run_seq, True, body) for run_seq, body in enumerate(bodies)),
        (99, False, None),
    ]


def test_recorded_responses_are_replayed_and_validated_without_endpoint(
    spark, tmp_path
):
    runs = [(1, 1, NOW, 49, None, None), (2, 404, NOW, 4, None, None)]
    recorded_chunks = [
        make_chunk(1, -49, -25, make_response_body(*[{}] * GROUP_CAP), total=3),
        make_chunk(1, -1, 0, "<html>", total=3),
    ]
    recorded_chunks += [
        *recorded_chunks,
        make_chunk(2, -4, 0, make_response_body(), zone=404),
    ]
    input_dir = write_tables(
        tmp_path,
        {
            "collector_runs": runs,
            "zones": [(1, None)],
            "landed_responses": recorded_chunks,
        },
    )
    assert values(
        fetch_live_window(spark, input_dir),
        "run_seq",
        "chunk_no",
        "replayed",
        "verdict",
        "truncated",
    ) == [
        (1, 1, True, "ok", True),
        (1, 2, False, "unanswered", None),
        (1, 3, True, "unreadable", None),
        (2, 1, False, "unlisted_zone", None),
    ]


def test_live_requests_respect_api_limits(spark, tmp_path):
    runs = [(1, 1, NOW, 25, None, None), (2, 404, NOW, 4, None, None)]
    input_dir = write_tables(tmp_path, {"collector_runs": runs, "zones": [(1, None)]})
    fetched_df = fetch_live_window(
        spark, input_dir, fake_service(tmp_path / "journal", "1 2024-01-30T23:00:00Z")
    )
    assert values(fetched_df, "replayed", "verdict", "group_count") == [
        (False, "ok", 1),
        (False, "unanswered", None),
        (False, "unlisted_zone", None),
    ]
    sent_payloads = sorted(
        file.read_text() for file in (tmp_path / "journal").iterdir()
    )
    assert [(payload,) for payload in sent_payloads] == values(
        fetched_df.filter("zone_id = 1"), "request"
    )
    first_request = json.loads(sent_payloads[0])
    assert first_request["variables"] == {
        "zone": "1",
        "since": "2024-01-29T23:00:00Z",
        "until": "2024-01-30T23:00:00Z",
    }
    assert f"{SAMPLED_DATASET}(limit: 10000," in first_request["query"]
    assert "avg{sampleInterval}" in first_request["query"]


def test_probes_request_selected_dataset(tmp_path):
    zones_df = make_df("zone_id bigint, zone_tag string", [(1, "tag-one")])
    planned_df = probing.plan_probes(zones_df, at(0.5), TOTALS_DATASET)
    responses_df = service.send_probes(
        fake_service(tmp_path / "journal"), planned_df, zones_df
    )
    assert values(
        probing.build_probe_report(responses_df), "window_hours", "verdict"
    ) == [(24, "no_dataset")]
    (sent_request,) = (
        json.loads(file.read_text()) for file in (tmp_path / "journal").iterdir()
    )
    assert sent_request["variables"]["zone"] == "tag-one"
    assert "countryMap{clientCountryName requests}" in sent_request["query"]


def test_http_transport_retries_only_transient_errors(monkeypatch):
    def make_http_error(status_code: int) -> urllib.error.HTTPError:
        return urllib.error.HTTPError(
            "https://service.example", status_code, "", None, io.BytesIO(b"refused")
        )

    responses = [
        TimeoutError(),
        make_http_error(429),
        io.BytesIO(b"answer"),
        make_http_error(403),
        *[make_http_error(502)] * 3,
    ]

    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "Bearer made-up"
        response = responses.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    # Dummy token, used only by this test.
    monkeypatch.setenv(service.TOKEN_VARIABLE, "made-up")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    post = service.http_transport("https://service.example", retry_pauses=(0, 0))
    assert [post("{}"), post("{}")] == ["answer", "refused"]
    with pytest.raises(OSError, match="502"):
        post("{}")


def test_invalid_groups_and_requests_without_status_are_quarantined(spark, tmp_path):
    parsed_df = rows.make_chunks_df(
        make_chunk(
            1,
            -4,
            0,
            make_response_body(make_sampled_group(), make_sampled_group(status=None)),
        )
    )
    assert collect.flatten_groups(parsed_df, f"{tmp_path}/bad").count() == 1
    assert values(Table.open(spark, f"{tmp_path}/bad").read()) == [
        (1, at(-4), 2, 1, "/", "status")
    ]

    null_status_request = rows.make_request(2, at(-1), status=None)
    archive = derived.archive_log(
        rows.make_request_log_df(
            rows.make_request(1, at(-1)), null_status_request, null_status_request
        ),
        f"{tmp_path}/log",
        NOW,
    )
    assert values(archive.read()) == [fact()]
    assert values(
        Table.open(spark, f"{tmp_path}/log/{derived.QUARANTINE_DIR}").read()
    ) == [null_status_request]


def test_hourly_totals_are_independent_of_load_order(spark, location):
    older_probe = rows.make_totals_probe(
        1,
        rows.make_totals_group(-1, 5),
        rows.make_totals_group(-2, 6),
        rows.make_totals_group(None, 7),
    )
    newer_probe = rows.make_totals_probe(
        2, rows.make_totals_group(-1, 8), rows.make_totals_group(-1, None, [("US", 3)])
    )
    for probe in (newer_probe, older_probe, older_probe):
        totals_table = derived.merge_hourly_totals(rows.probes(probe), location)
    assert values(totals_table.read(), "ts", "probe_id", "requests", "countries") == [
        (at(-2), 1, 6, []),
        (at(-1), 2, None, [{"item": "US", "requests": 3}]),
    ]
    assert values(
        Table.open(spark, f"{location}/{derived.QUARANTINE_DIR}").read(), "requests"
    ) == [(7,)]


def test_daily_refresh_updates_only_loaded_days(location):
    unchanged_rows = [fact(hour=-2000), fact(hour=-2), fact(zone=2)]
    daily_table = derived.build_daily_table(
        classify(facts(*unchanged_rows, fact(hour=-30))), location
    )
    old_month_files = {
        file for file in daily_table.read().inputFiles() if "2023-11" in file
    }
    loaded_rows = [fact(hour=-1, requests=5), fact(hour=-60)]
    for _ in range(2):
        derived.refresh_daily_table(
            daily_table,
            classify(facts(*unchanged_rows, *loaded_rows)),
            facts(*loaded_rows, fact(hour=-30)),
        )
        assert values(daily_table.read(), "zone_id", "d", "total", "refreshed") == [
            (1, at(-2000).date(), 1, False),
            (1, at(-60).date(), 1, True),
            (1, at(-1).date(), 6, True),
            (2, at(-1).date(), 1, False),
        ]
    assert old_month_files and old_month_files < set(daily_table.read().inputFiles())
