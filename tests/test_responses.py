"""Tests for collection windows, response parsing, group typing and run validation. Malformed bodies are synthetic."""

import json

import pytest

from edgetally.operators import audits, windows
from edgetally.operators.chunks import (
    get_invalid_groups,
    get_valid_groups,
    store_chunks,
)
from edgetally.schemas import COLLECTOR_RUNS_SCHEMA, SAMPLED_DATASET
from edgetally.sources.scratch import ScratchFolder
from tests.rows import (
    at,
    make_response_body,
    make_chunk,
    make_chunks_df,
    make_df,
    make_sampled_group,
    make_landed_df,
    values,
    zones,
)


def test_resolves_windows_and_plans_chunks():
    runs_df = make_df(
        COLLECTOR_RUNS_SCHEMA,
        [
            (1, 1, at(0.4), None, None, ""),
            (2, 1, at(0), 30, None, "2024-01-30T02:00:00+02:00"),
            (3, 1, at(0), 99, "2024-01-30T23:30", None),
            (4, 1, at(0), -3, None, None),
            (5, 1, at(0), 4, "last week", None),
        ],
    )
    assert values(
        windows.resolve_windows(runs_df), "run_seq", "since", "until", "state"
    ) == [
        (1, at(-4), at(0), "ok"),
        (2, at(-54), at(-24), "ok"),
        (3, at(-0.5), at(0), "partial_hour"),
        (4, at(3), at(0), "empty"),
        (5, None, None, "bad_argument"),
    ]
    assert values(windows.plan_chunks(runs_df).drop("zone_id")) == [
        (1, 1, 1, at(-4), at(0)),
        (2, 1, 2, at(-54), at(-30)),
        (2, 2, 2, at(-30), at(-24)),
        (3, 1, 1, at(-0.5), at(0)),
    ]


def test_run_seq_is_unique_deterministic_and_increases_over_time():
    zones_df = zones(*range(3000))
    first_runs = values(windows.start_runs(zones_df, at(0)), "run_seq", "zone_id")
    assert len(dict(first_runs)) == 3000
    assert (
        values(windows.start_runs(zones_df.repartition(3), at(0)), "run_seq", "zone_id")
        == first_runs
    )
    assert (
        values(windows.start_runs(zones_df, at(seconds=1)), "run_seq", "zone_id")[0]
        > first_runs[-1]
    )
    with pytest.raises(ValueError, match="partial_hour"):
        windows.start_runs(zones_df, at(0), since="2024-01-30T10:30Z")


def test_classifies_response_bodies():
    def make_body_with_zones(*zone_entries) -> str:
        return json.dumps({"data": {"viewer": {"zones": zone_entries}}}, indent=2)

    malformed_bodies = [
        None,
        "",
        " ",
        "<html>",
        "[]",
        f"[{make_response_body()}]",
        "null",
        "7",
        "{'data': 1}",
        '{"a": NaN}',
    ]
    malformed_bodies += [
        make_response_body(make_sampled_group())[:length]
        for length in range(1, len(make_response_body(make_sampled_group())))
    ]
    malformed_bodies += [
        make_response_body() + suffix
        for suffix in ("x", "}", "]", ",{}", make_response_body())
    ]
    cases = [
        *((body, "unreadable", None, None) for body in malformed_bodies),
        (
            make_response_body(
                make_sampled_group(),
                errors=[{"message": "a"}, {"message": None}, {"message": "b"}],
            ),
            "errors",
            None,
            "a; b",
        ),
        (make_response_body(errors=["not an object"]), "errors", None, ""),
        (make_response_body(errors="not a list"), "no_groups", 0, None),
        (make_response_body(errors=[]), "no_groups", 0, None),
        ("{}", "no_zones", None, None),
        ('{"data": "down"}', "no_zones", None, None),
        (make_body_with_zones(), "no_zones", None, None),
        (make_body_with_zones(None), "no_dataset", None, None),
        (make_body_with_zones({SAMPLED_DATASET.lower(): []}), "no_dataset", None, None),
        (
            make_body_with_zones(
                {SAMPLED_DATASET: None}, {SAMPLED_DATASET: [make_sampled_group()]}
            ),
            "no_dataset",
            None,
            None,
        ),
        (
            make_body_with_zones(
                {"tag": "extra", SAMPLED_DATASET: [make_sampled_group()]}, 5
            ),
            "ok",
            1,
            None,
        ),
        (
            make_response_body(
                make_sampled_group(), 5, None, {"avg": 3, "dimensions": []}
            ),
            "ok",
            4,
            None,
        ),
        (f"\n {make_response_body(make_sampled_group())}\r\n", "ok", 1, None),
    ]
    parsed_df = make_chunks_df(
        *(make_chunk(run_seq, -4, 0, case[0]) for run_seq, case in enumerate(cases))
    )
    expected = [(run_seq, *case[1:]) for run_seq, case in enumerate(cases)]
    assert (
        values(parsed_df, "run_seq", "verdict", "group_count", "messages") == expected
    )


@pytest.mark.parametrize(
    "misfits", [[], ["not a group"]], ids=["quick reading", "tolerant reading"]
)
def test_groups_are_cast_to_typed_rows_or_flagged_invalid(misfits):
    groups = [
        make_sampled_group(path="/é\n", count=5, interval=2.0, size=2**53 + 1),
        make_sampled_group(path=None, country=None, count="7", status="200")
        | {"avg": None, "sum": None},
        make_sampled_group(count=1.0, interval="2.5", status=404.0, size=9.9),
        make_sampled_group(count=5, interval=0),
        make_sampled_group(count=1.5),
        make_sampled_group(status=32768, interval="NaN"),
        make_sampled_group("2024-01-30", size="many"),
    ]
    parsed_df = make_chunks_df(
        make_chunk(1, -4, 0, make_response_body(*groups, *misfits))
    )
    assert values(
        get_valid_groups(parsed_df).drop("run_seq", "chunk_since", "zone_id", "ts")
    ) == [
        (1, "/é\n", "US", 200, 5, 2.0, 10, 2**53 + 1),
        (2, "", "", 200, 7, 1.0, 7, 0),
        (3, "/", "US", 404, 1, 2.5, 2, 9),
        (4, "/", "US", 200, 5, 1.0, 5, 100),
    ]
    assert values(get_invalid_groups(parsed_df), "group_no", "faults") == [
        (5, "count, est_requests"),
        (6, "status, sample_interval, est_requests"),
        (7, "ts, bytes"),
        *((8, "ts, status, count, est_requests") for _ in misfits),
    ]


def test_first_failed_check_across_chunks_determines_run_outcome():
    valid_group = make_sampled_group()
    invalid_group = make_sampled_group(count=None)
    out_of_window_group = make_sampled_group(0)
    cases = [
        (
            "bad_response",
            3,
            [(-4, 0, make_response_body(invalid_group)), (-8, -4, None)],
        ),
        (
            "incomplete",
            2,
            [(-4.5, 0, make_response_body()), (-4.5, 0, make_response_body())],
        ),
        ("bad_window", 1, [(0, 0, make_response_body(invalid_group))]),
        (
            "bad_group",
            2,
            [
                (-4, 0, make_response_body(out_of_window_group)),
                (-8, -4, make_response_body(invalid_group)),
            ],
        ),
        (
            "stray_group",
            2,
            [
                (-4, 0, make_response_body(valid_group)),
                (-8, -4, make_response_body(valid_group)),
            ],
        ),
        ("stray_group", 1, [(-4, 0, make_response_body(make_sampled_group(-1.5)))]),
        (
            "duplicate_key",
            1,
            [
                (
                    -4,
                    0,
                    make_response_body(
                        make_sampled_group(path=None), make_sampled_group(path="")
                    ),
                )
            ],
        ),
        (
            "accepted",
            1,
            [
                (-4, 0, make_response_body(valid_group)),
                (-4, 0, make_response_body(valid_group)),
            ],
        ),
        (
            "accepted",
            1,
            [
                (
                    -4,
                    0,
                    make_response_body(
                        make_sampled_group(country="a b", path="c"),
                        make_sampled_group(country="a", path="b c"),
                    ),
                )
            ],
        ),
    ]
    parsed_df = make_chunks_df(
        *(
            make_chunk(run_seq, *chunk_args, total=total)
            for run_seq, (_, total, chunks) in enumerate(cases)
            for chunk_args in chunks
        )
    )
    assert values(audits.validate_runs(parsed_df), "run_seq", "outcome") == [
        (run_seq, case[0]) for run_seq, case in enumerate(cases)
    ]
    assert values(audits.get_accepted_chunks(parsed_df), "run_seq") == [(7,), (8,)]


@pytest.mark.parametrize("copies", [0, 3, 1500])
def test_store_chunks_removes_duplicates(spark, copies):
    chunks = [
        make_chunk(1, -4, 0, make_response_body(make_sampled_group())),
        make_chunk(1, -8, -4, make_response_body()),
        make_chunk(2, -4, 0, None),
    ]
    with ScratchFolder(spark) as scratch:
        assert values(
            store_chunks(make_landed_df(*chunks, *chunks[:1] * copies), scratch)
        ) == values(make_chunks_df(*chunks))


def test_reaching_group_cap_flags_truncation_without_rejecting_run():
    parsed_df = make_chunks_df(
        make_chunk(
            1, -4, 0, make_response_body(make_sampled_group(-1), make_sampled_group(-2))
        ),
        make_chunk(2, -4, 0, make_response_body(make_sampled_group())),
    )
    assert values(
        audits.flag_truncated_responses(parsed_df, group_cap=2), "run_seq", "truncated"
    ) == [(1, True), (2, False)]
    assert values(
        audits.validate_runs(parsed_df, group_cap=2), "outcome", "truncated_chunks"
    ) == [
        ("accepted", 0),
        ("accepted", 1),
    ]


@pytest.mark.parametrize("text", ["2d", "7f", "0x1p3", "1e", "1,5", "", "Infinity"])
def test_only_decimal_strings_parse_as_numbers(text):
    groups = [
        make_sampled_group(interval=text),
        make_sampled_group(size=text),
        make_sampled_group(interval=" +.25e1 ", size="7."),
    ]
    parsed_df = make_chunks_df(
        *(
            make_chunk(run_seq, -4, 0, make_response_body(group))
            for run_seq, group in enumerate(groups)
        )
    )
    outcomes = values(audits.validate_runs(parsed_df), "run_seq", "outcome")
    assert outcomes == [(0, "bad_group"), (1, "bad_group"), (2, "accepted")]


def test_unknown_json_fields_are_ignored():
    base_bodies = [
        make_response_body(make_sampled_group(count=3)),
        make_response_body(make_sampled_group(count=3), 5),
        make_response_body(),
        make_response_body(errors=[{"message": "a"}, 7]),
        '{"data": 1}',
    ]
    extra_fields = [
        "",
        '"zoneTag": "a", ',
        '"x": 1, "x": [2], ',
        '"zoneTag": "a", "x": {"y": 1, "y": 2}, "x": null, ',
    ]
    bodies = [
        body.replace('{"', f'{{{extra}"')
        for extra in extra_fields
        for body in base_bodies
    ]
    parsed_df = make_chunks_df(
        *(make_chunk(run_seq, -4, 0, body) for run_seq, body in enumerate(bodies))
    )
    actual = [
        row[1:]
        for row in values(parsed_df, "run_seq", "verdict", "messages", "groups.count")
    ]
    expected = [
        ("ok", None, [3]),
        ("ok", None, [3, None]),
        ("no_groups", None, []),
        ("errors", "a", None),
    ]
    assert actual == [*expected, ("no_zones", None, None)] * len(extra_fields)
