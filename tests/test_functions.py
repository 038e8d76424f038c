"""Tests that compare column expressions with plain Python reference results."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from edgetally.functions import labels, numbers, times
from edgetally.functions.categories import SITE_PAGES, Rule, path_category
from tests.rows import at, make_df


def evaluate(expression: Column, inputs, schema: str = "x string") -> dict:
    table = make_df(schema, [(value,) for value in inputs]).select(expression).toArrow()
    return dict(zip(inputs, table.columns[0].to_pylist()))


def test_default_categories():
    paths_by_category = {
        "blog": ["/blog/", "/blog/a-post/", "/blog/wp-login.php"],
        "site": [
            *SITE_PAGES,
            "/assets/x.css",
            "/categories/a/",
            "/tags/b/",
            "/archive.zip",
            "/about-us",
        ],
        "spam": [
            "/blog",
            "/Blog/x/",
            "/assets",
            "/tags",
            "/robots.txt ",
            "/robotsxtxt",
            "/.env",
            " /",
        ],
    }
    expected = {
        path: category
        for category, paths in paths_by_category.items()
        for path in paths
    }
    assert evaluate(path_category(), expected, "path string") == expected


def test_first_matching_rule_takes_precedence_and_patterns_are_literal():
    rules = [
        Rule("suffix", ".php", "spam"),
        Rule("contains", "%_", "odd"),
        Rule("prefix", "/a", "site"),
    ]
    expected = {"/a.php": "spam", "/axphp": "site", "/a%_": "odd", "/b": "spam"}
    assert evaluate(path_category(rules), expected, "path string") == expected
    with pytest.raises(ValueError, match="match kind"):
        Rule("regex", ".*", "site")


@pytest.mark.parametrize("categories", [1, 2])
def test_path_category_supports_large_rule_lists(categories):
    rules = [
        Rule("exact", f"/{number}", f"kind-{number % categories}")
        for number in range(3000)
    ]
    expected = {"/2998": "kind-0", "/3000": "spam"}
    assert evaluate(path_category(rules), expected, "path string") == expected


def test_parse_iso_8601_matches_python():
    dates = [
        "2024-01-30",
        "20240229",
        "2023-02-29",
        "2024-13-01",
        "2020-W53-7",
        "2021-W53-1",
        "2024W051",
        "2024-W00",
    ]
    time_parts = [
        "",
        "T10",
        " 10:30",
        "T1030",
        "T23:59:59.1234567",
        "T00:00:00,5",
        "T25:00",
        "T10:60",
        "T10:00:60",
    ]
    offsets = ["", "Z", "+02:00", "-0530", "+14", "+24:00"]
    inputs = [
        date + time_part + (offset if time_part else "")
        for date in dates
        for time_part in time_parts
        for offset in offsets
    ]
    inputs += [
        "",
        "2024",
        "2024-01",
        "2024-1-5",
        "27/01/2024",
        " 2024-01-30",
        "2024-01-30\n",
        "0000-01-01",
        "now",
    ]

    def parse_with_python(text: str) -> datetime | None:
        try:
            return times.as_utc(datetime.fromisoformat(text))
        except ValueError:
            return None

    assert evaluate(times.parse_iso_8601("x"), inputs) == {
        text: parse_with_python(text) for text in inputs
    }


def test_service_timestamps_use_strict_format():
    malformed = [
        "2024-01-30",
        "2024-01-30 23:00:00",
        "2024-02-30T00:00:00Z",
        "2024-01-30T24:00:00Z",
        None,
    ]
    expected = {"2024-01-30T23:00:00Z": at(-1)} | dict.fromkeys(malformed)
    assert evaluate(times.parse_service_time(col("x")), expected) == expected
    assert evaluate(
        times.format_service_time(col("x")), [at(seconds=-59)], "x timestamp"
    ) == {at(seconds=-59): "2024-01-30T23:59:01Z"}


def test_sampling_correction_rounds_half_to_even():
    expected = {2.5: 2, 3.5: 4, 0.5: 0, 1.7: 2, 0.0: 1, None: 1}
    assert (
        evaluate(numbers.correct_for_sampling(lit(1), col("x")), expected, "x double")
        == expected
    )


def test_parse_integer_accepts_float_notation():
    expected = {
        "5": 5,
        "5.0": 5,
        "1.0E7": 10**7,
        "9007199254740993.0": 2**53 + 1,
        "-3": -3,
    }
    expected |= dict.fromkeys(["5.5", "n/a", "", "1e30", "true", "NaN", None])
    assert evaluate(numbers.parse_integer(col("x")), expected) == expected


def test_compact_numbers_round_the_exact_binary_quotient():
    def format_with_decimal(number: int) -> str:
        if number < 1000:
            return str(number)
        unit, suffix = (1000, "k") if number < 10**6 else (10**6, "M")
        return (
            f"{Decimal(number / unit).quantize(Decimal('0.1'), ROUND_HALF_UP)}{suffix}"
        )

    inputs = [999, 999_999, 2**62, *range(0, 10**6, 50), *range(10**6, 10**9, 50_000)]
    assert evaluate(labels.format_compact_number(col("x")), inputs, "x bigint") == {
        n: format_with_decimal(n) for n in inputs
    }
    assert [format_with_decimal(number) for number in (1150, 1250, 999_999)] == [
        "1.1k",
        "1.3k",
        "1000.0k",
    ]


@pytest.mark.parametrize(
    ("label", "column", "wanted"),
    [
        (
            labels.percent_label,
            "x double",
            {0.0: "0%", 0.4: "0.4%", 19.4: "19.4%", 100.0: "100%"},
        ),
        (
            labels.age_label,
            "x bigint",
            {
                None: "no data",
                0: "just now",
                59: "59m ago",
                60: "1h ago",
                2879: "1d ago",
            },
        ),
        (
            labels.collection_status,
            "x bigint",
            {-5: "ok", 179: "ok", 180: "warn", 720: "dead", None: "dead"},
        ),
        (
            labels.post_slug,
            "x string",
            {"/blog/a/b/": "a/b", "/blog//": "/blog//", "/blog/a/\n": "a/\n"},
        ),
    ],
)
def test_labels(label, column, wanted):
    assert evaluate(label(col("x")), wanted, column) == wanted
