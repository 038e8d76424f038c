"""Time filters that also prune partitions when the source table is partitioned by time."""

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from edgetally.functions.times import as_utc, to_timestamp_column, add_hours, utc_day
from edgetally.schemas import PARTITION_DAY

# The dashboard's trailing periods and their lengths in days. They are not calendar periods.
PERIOD_DAYS = {
    "day": 1,
    "week": 7,
    "quarter": 90,
    "semester": 180,
    "year": 365,
    "all": None,
}
PERIODS = tuple(PERIOD_DAYS)
GRANULARITIES = ("hour", "day", "month")
RECENT_DAYS = 30


def validate_choices(
    values: str | Sequence[str], allowed: Collection[str], label: str
) -> list[str]:
    """Return ``values`` as a deduplicated list. Raise ``ValueError`` if it is empty or any value is not allowed."""
    selected = [values] if isinstance(values, str) else list(dict.fromkeys(values))
    if not selected or not set(selected) <= set(allowed):
        raise ValueError(
            f"unknown {label} {values!r}; choose from {', '.join(allowed)}"
        )
    return selected


def days_before(as_of: datetime | Column, days: int) -> Column:
    if isinstance(as_of, Column):
        return add_hours(as_of, -24 * days)
    return to_timestamp_column(as_utc(as_of) - timedelta(days=days))


def is_recent(as_of: datetime, days: int | None = RECENT_DAYS) -> Column:
    """Check whether ``ts`` is strictly after the cutoff, with no upper bound. Always true if ``days`` is None."""
    return lit(True) if days is None else col("ts") > days_before(as_of, days)


def in_window(since: datetime | Column, until: datetime | Column) -> Column:
    return (col("ts") >= to_timestamp_column(since)) & (
        col("ts") < to_timestamp_column(until)
    )


def filter_recent(
    rows: DataFrame, as_of: datetime, days: int | None = RECENT_DAYS
) -> DataFrame:
    if days is not None and PARTITION_DAY in rows.columns:
        rows = rows.filter(col(PARTITION_DAY) >= utc_day(days_before(as_of, days)))
    return rows.filter(is_recent(as_of, days))


def within(
    rows: DataFrame, since: datetime | Column, until: datetime | Column
) -> DataFrame:
    """Filter rows to the half-open window ``[since, until)``."""
    if PARTITION_DAY in rows.columns:
        day = col(PARTITION_DAY)
        first_day = utc_day(to_timestamp_column(since))
        last_day = utc_day(to_timestamp_column(until))
        rows = rows.filter(
            (day >= first_day) & ((day <= last_day) | (day == F.last_day(last_day)))
        )
    return rows.filter(in_window(since, until))


def filter_to_slot_range(
    rows: DataFrame, slots: DataFrame, slot_hours: int = 1
) -> DataFrame:
    """Filter rows to the time range spanned by ``slots``, each of which starts at its ``ts``.

    Apply this before joining to a few days of keys to avoid scanning the full history.
    """
    since = slots.agg(F.min("ts")).scalar()
    until = slots.agg(add_hours(F.max("ts"), slot_hours)).scalar()
    return within(rows, since, until)


def filter_to_periods(
    rows: DataFrame, as_of: datetime, periods: Sequence[str]
) -> DataFrame:
    return filter_recent(rows, as_of, PERIOD_DAYS[max(periods, key=PERIODS.index)])


def sum_by_period(
    rows: DataFrame,
    keys: Sequence[str],
    as_of: datetime,
    periods: str | Sequence[str],
    **measures: Column,
) -> DataFrame:
    """Sum each named measure for every key and ``period`` that has rows.

    All periods are aggregated in one pass and then unpivoted, so six periods cost one scan and one shuffle.
    """
    periods = validate_choices(periods, PERIODS, "period")

    def aggregate_period(period: str) -> Column:
        in_period = is_recent(as_of, PERIOD_DAYS[period])
        sums = [
            F.sum(when(in_period, measure)).alias(name)
            for name, measure in measures.items()
        ]
        return struct(lit(period).alias("period"), *sums)

    wide = (
        filter_to_periods(rows, as_of, periods)
        .groupBy(*keys)
        .agg(array(*map(aggregate_period, periods)).alias("sums"))
    )
    return wide.select(*keys, inline("sums")).dropna("all", subset=list(measures))
