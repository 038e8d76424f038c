"""Format raw values as dashboard display labels."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    floor,
    format_string,
    length,
    lit,
    regexp_replace,
    substring,
    when,
)

from edgetally.functions.categories import BLOG_PREFIX

# Data freshness thresholds: exclusive upper bounds on age, in minutes, for the ok and warn statuses.
OK_MINUTES = 180
WARN_MINUTES = 720


def format_compact_number(number: Column) -> Column:
    """Format a number in compact notation, such as ``999``, ``1.2k`` or ``3.4M``."""
    return (
        when(number < 1_000, number.cast("string"))
        .when(number < 1_000_000, concat(_format_one_decimal(number / 1_000), lit("k")))
        .otherwise(concat(_format_one_decimal(number / 1_000_000), lit("M")))
    )


def _format_one_decimal(value: Column) -> Column:
    """Format a double to one decimal place, rounding its exact binary value half up to match browsers.

    ``format_number`` rounds half to even. Only .25 and .75 are exact ties in binary, and only .25
    would round down.
    """
    return call_function(
        "format_number",
        when(value % 1 == 0.25, value + 0.01).otherwise(value),
        lit("0.0"),
    )


def percent_label(pct: Column) -> Column:
    """Format a percentage, such as ``75%`` or ``19.4%``."""
    return concat(call_function("format_number", pct, lit("0.#")), lit("%"))


def age_label(minutes: Column) -> Column:
    """Format an age in its largest whole unit, such as ``5h ago``."""
    label = when(minutes.isNull(), "no data")
    for unit, unit_minutes in (("d", 24 * 60), ("h", 60), ("m", 1)):
        label = label.when(
            minutes >= unit_minutes,
            format_string(f"%d{unit} ago", floor(minutes / unit_minutes)),
        )
    return label.otherwise("just now")


def collection_status(age_minutes: Column) -> Column:
    """Classify data freshness as ``ok``, ``warn`` or ``dead``. A null age maps to ``dead``."""
    return (
        when(age_minutes < OK_MINUTES, "ok")
        .when(age_minutes < WARN_MINUTES, "warn")
        .otherwise("dead")
    )


def post_slug(path: Column) -> Column:
    """Strip the blog prefix and one trailing slash, falling back to the full path if the result is empty."""
    slug = regexp_replace(path, rf"^{re.escape(BLOG_PREFIX)}|/\z", "")
    return when(slug != "", slug).otherwise(path)


def truncate_text(text: Column, width: int) -> Column:
    """Truncate text to at most ``width`` code points, ending with an ellipsis if it was shortened."""
    return when(
        length(text) > width, concat(substring(text, 1, width - 1), lit("…"))
    ).otherwise(text)
