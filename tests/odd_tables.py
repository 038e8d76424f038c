"""Synthetic input tables densely populated with edge cases that are rare in real data.

Values are sampled from short lists, so ties, duplicate keys and boundary timestamps are common. The malformed
responses are also synthetic.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from edgetally.schemas import INPUT_SCHEMAS, SAMPLED_DATASET, TOTALS_DATASET
from tests.rows import (
    NOW,
    make_arrow_table,
    at,
    make_response_body,
    make_chunk,
    fact,
    make_sampled_group,
    make_request,
    format_api_timestamp,
    make_totals_group,
    make_totals_probe,
)

ZONES = [-7, 0, 1, 1, 1, 2**62]
PATHS = [
    *(
        "",
        "/",
        "/archive.zip",
        "/assets/a.css",
        "/robots.txt",
        "/robots.txt ",
        "/robotsxtxt",
    ),
    *(
        "/blog/",
        "/blog//",
        "/blog/a/",
        "/blog/a",
        "/blog/a/\n",
        "/blog/～/",
        "/blog/" + "🚀" * 31,
    ),
    *(
        "/blog",
        "/Blog/a/",
        "no-slash",
        "//",
        "/a/b/c.php",
        "/a/b/",
        '/"\\\t\r\n\x00',
        "/%_.",
        "/" + "é" * 3000,
    ),
]
COUNTRIES = ["US", "US", "us", "", "T1", "DE"]
STATUSES = [200, 200, 304, 206, 404, 404, 0, -1]
CUTOFF_DAYS = [0, 1, 7, 14, 30, 90, 180, 365, 400]
INTERVALS = [None, 0.0, 0.5, 1.0, 1.0, 1.5, 2.5, 100.0]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    "{}",
    make_response_body()[:-9],
    make_response_body() + "x",
    make_response_body(errors=[{"message": None}]),
]
MALFORMED_GROUPS = [
    make_sampled_group(count="n/a"),
    make_sampled_group(status=70000),
    make_sampled_group("2024-02-30T00:00:00Z"),
    make_sampled_group(size="big"),
    5,
    None,
]


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    runs, responses = _generate_runs_and_responses(rng)
    match_kinds = ["exact", "prefix", "suffix", "contains", "regex"]
    patterns = [
        "",
        "/",
        "/blog/",
        "a/",
        "%",
        "_",
        ".",
        ".php",
        "🚀",
        "é",
        "\n",
        "/a/b/",
    ]
    return {
        "zones": [(1, "https://one.example"), (0, None), (99, "https://quiet.example")],
        "geo_regions": [
            ("us", "Westland"),
            ("de", None),
            ("fr", "Unvisited"),
            ("T1", "Upper case"),
        ],
        "requests_hourly": _facts(rng),
        "request_log": _generate_request_log(rng),
        "collector_runs": runs,
        "landed_responses": responses,
        "probe_responses": _generate_probes(rng),
        "path_labels": [
            (
                label_id,
                rng.choice(PATHS),
                rng.choice([True, False, None]),
                at(-24 * rng.randrange(60)),
            )
            for label_id in range(40)
        ],
        "path_rules": [
            (
                rule_id,
                rng.choice("ab"),
                rng.randrange(-2, 3),
                *map(rng.choice, (match_kinds, patterns, ["blog", "own"])),
            )
            for rule_id in range(24)
        ],
        "imported_hourly": _generate_imported_rows(rng),
    }


def _facts(rng: random.Random) -> list[tuple]:
    rows = [
        fact(
            rng.choice(PATHS),
            requests=rng.choice([0, 1, 1, 2, 50, 1250]),
            hour=-24 * rng.choice(CUTOFF_DAYS) + rng.choice([-30, -3, -2, -1, 0, 0, 1]),
            zone=rng.choice(ZONES),
            country=rng.choice(COUNTRIES),
            status=rng.choice(STATUSES),
            count=rng.randrange(4),
            interval=rng.choice(INTERVALS[1:]),
            size=rng.choice([0, 7, 2**40]),
        )
        for _ in range(1500)
    ]
    zero_count_row = fact(requests=0, count=0, zone=5)
    future_row = fact(hour=2, zone=6)
    epoch_row = fact(hour=-NOW.timestamp() / 3600, zone=8)
    return [
        *{row[:5]: row for row in rows}.values(),
        zero_count_row,
        future_row,
        epoch_row,
    ]


def _generate_imported_rows(rng: random.Random) -> list[tuple]:
    def generate_row() -> tuple:
        hour = rng.choice([-1, -2, -7, -8, -7.5, -8 + 1 / 3.6e9, -5000])
        zone = rng.choice([*ZONES, 44])
        measures = rng.randrange(4), rng.choice(INTERVALS), rng.choice([None, 9]), 7
        nullable_values = (
            at(hour),
            rng.choice(PATHS[:3]),
            rng.choice(COUNTRIES[1:4]),
            200,
            *measures,
        )
        return zone, *(
            None if rng.random() < 0.1 else value for value in nullable_values
        )

    return [(row_id, *generate_row()) for row_id in rng.sample(range(-500, 5000), 600)]


def _generate_request_log(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in range(3000):
        minute = rng.choice([-258, -175, -174, -24, -4, -3, -1, 0]) * 60 + rng.choice(
            [-5, 0, 0, 5, 10, 16, 59]
        )
        rows.append(
            make_request(
                request_id,
                at(minutes=minute),
                path=rng.choice([None, "/unseen.php", "/unseen/é", *PATHS]),
                zone=rng.choice(ZONES),
                country=rng.choice([None, *COUNTRIES]),
                status=rng.choice([None, *STATUSES]),
                interval=rng.choice(INTERVALS),
                size=rng.choice([None, 0, 7, 2**40]),
                received=at(
                    minutes=minute
                    + rng.choice([-1, 0, 0, 0, 0, 179, 180, 239, 240, 3000])
                ),
            )
        )
    return rows + rng.choices(rows, k=100) + [rows[0]] * 1000


def _generate_runs_and_responses(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    runs, responses = [], []
    for run_id in rng.sample(range(-100_000, 300_000), 150):
        zone, until = rng.choice([*ZONES, 77]), rng.choice(
            [0, 0, -1, -2, -3, -24, -0.5]
        )
        hours = rng.choice([None, None, None, 1, 30, 49, 0, -2])
        until_text = rng.choice([format_api_timestamp(until)] * 8 + ["", "yesterday"])
        runs.append(
            (run_id, zone, at(minutes=rng.randrange(-90, 50)), hours, None, until_text)
        )
        chunk_starts = [until - offset for offset in range(hours or 4, 0, -24)]
        for start in chunk_starts:
            end = min(start + 24, until)
            if rng.random() < 0.9:
                body = _generate_response(rng, start, end)
                responses.append(
                    make_chunk(
                        run_id,
                        start,
                        end,
                        body,
                        zone,
                        len(chunk_starts),
                        rng.choice([-13, -12, -3, -2, 1]),
                    )
                )
    return runs, responses + rng.choices(responses, k=20)


def _generate_response(rng: random.Random, since: float, until: float) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(MALFORMED_BODIES)
    groups = [
        make_sampled_group(
            rng.choice([since, until - 1] * 20 + [until]),
            rng.choice([None, *PATHS[:12]]),
            rng.choice([1, 3, "5", 5.0]),
            rng.choice([*INTERVALS, "1.5"]),
            country=rng.choice([None, "", "US"]),
            status=rng.choice([200, "200", 404.0]),
            size=rng.choice([None, 7, "7", 7.9]),
        )
        for _ in range(rng.choice([0, 0, 1, 3, 6]))
    ]
    return make_response_body(
        *groups, *rng.choice([[]] * 12 + [groups[:1], [rng.choice(MALFORMED_GROUPS)]])
    )


def _generate_probes(rng: random.Random) -> list[tuple]:
    def generate_map_entries(keys: list) -> list[tuple]:
        return [
            (rng.choice([None, *keys]), rng.choice([None, 0, 4, 9]))
            for _ in range(rng.randrange(5))
        ]

    def generate_totals_group() -> dict:
        hour = rng.choice([None, -1, -2, -3, -24, -25, -50])
        requests = rng.choice([None, 0, 12])
        byte_sums = {
            name: rng.choice([None, 0, 800]) for name in ("bytes", "edgeResponseBytes")
        }
        return make_totals_group(
            hour,
            requests,
            generate_map_entries(COUNTRIES),
            generate_map_entries(STATUSES),
            **byte_sums,
        )

    sampled_body = make_response_body(
        *MALFORMED_GROUPS,
        *(
            make_sampled_group(path=path, count=1, interval=3.5)
            for path in [None, *PATHS]
        ),
    )
    extra_responses = [
        (SAMPLED_DATASET, sampled_body),
        (TOTALS_DATASET, sampled_body),
        ("custom", make_response_body(make_sampled_group(), dataset="custom")),
    ]
    extra_responses += [(TOTALS_DATASET, body) for body in MALFORMED_BODIES]
    return [
        *(
            make_totals_probe(
                probe_id,
                *(generate_totals_group() for _ in range(4)),
                zone=rng.choice(ZONES),
            )
            for probe_id in range(20)
        ),
        *(
            (100 + index, 1, dataset, at(-5.5), NOW, body)
            for index, (dataset, body) in enumerate(extra_responses)
        ),
    ]
