"""Expose the archive and its reports as Spark SQL temporary views."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, lit, zeroifnull

from edgetally.functions.categories import DEFAULT_RULES
from edgetally.functions.times import utc_day
from edgetally.operators import reports
from edgetally.operators.periods import within
from edgetally.operators.rules import Rules
from edgetally.schemas import PARTITION_COLUMNS, PARTITION_DAY

ARCHIVE_VIEW = "requests_hourly"

PARTITIONED_VIEW = "v_partitioned"
"""``v_classified`` with the partition columns. Filtering on ``last_day`` enables partition pruning."""

# Each view maps to a report and its arguments. The definitions are plain data so that snapshots can serialize them.
VIEWS = {
    "v_classified": {"report": "classified"},
    "v_by_category_hourly": {"report": "category_hourly"},
    "v_daily_split": {"report": "daily_split"},
    "v_top_blog_30d": {
        "report": "recent_top_posts",
        "arguments": {"days": 30, "limit": 50},
    },
    "v_country_30d": {"report": "recent_countries", "arguments": {"days": 30}},
    "v_top_spam_30d": {
        "report": "recent_top_spam",
        "arguments": {"days": 30, "limit": 50},
    },
}

_REPORTS = {
    "classified": lambda classified, as_of: classified,
    "category_hourly": lambda classified, as_of: reports.category_hourly(classified),
    "daily_split": lambda classified, as_of: reports.compute_daily_split(classified),
    "recent_top_posts": reports.recent_top_posts,
    "recent_countries": reports.recent_countries,
    "recent_top_spam": reports.recent_top_spam,
}


def publish_views(
    facts: DataFrame,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    views: Mapping[str, dict] = VIEWS,
    window: tuple[datetime, datetime] | None = None,
) -> list[str]:
    """Create or replace the temporary views for the archive and its reports, and return their names.

    The views are lazy, so republishing with new rules reclassifies all history without rewriting data. Without
    ``as_of``, lookback periods are relative to each query's execution time. A half-open ``window`` restricts both the
    views and the scan to that time range.
    """
    facts = within(facts, *window) if window else facts
    classified = reports.classify(facts, rules)
    reference_time = as_of or current_timestamp()
    view_dfs = {ARCHIVE_VIEW: facts} | {
        name: _REPORTS[view["report"]](
            classified, reference_time, **view.get("arguments", {})
        )
        for name, view in views.items()
    }
    for name, df in view_dfs.items():
        df.drop(*PARTITION_COLUMNS).createOrReplaceTempView(name)
    partitioned_df = (
        classified
        if PARTITION_DAY in facts.columns
        else classified.withColumn(PARTITION_DAY, utc_day("ts"))
    )
    partitioned_df.createOrReplaceTempView(PARTITIONED_VIEW)
    return list(view_dfs)


def run_sql(
    facts: DataFrame,
    query: str,
    as_of: datetime | None = None,
    parameters: dict[str, Any] | None = None,
    rules: Rules = DEFAULT_RULES,
    window: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Run Spark SQL over the archive and its views. Each ``:name`` in the query is bound from ``parameters``."""
    publish_views(facts, as_of, rules, window=window)
    return facts.sparkSession.sql(query, parameters)


def view_totals(
    spark: SparkSession, names: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return row counts and request totals per view, as a sanity check that the views are queryable and consistent."""

    def aggregate_view(name: str) -> DataFrame:
        view = spark.sql("SELECT * FROM IDENTIFIER(:name)", {"name": name})
        measure = next(
            column
            for column in ("est_requests", "total", "requests")
            if column in view.columns
        )
        totals = view.groupBy(*group_by).agg(
            count("*").alias("row_count"), zeroifnull(F.sum(measure)).alias("requests")
        )
        return totals.select(lit(name).alias("name"), "*")

    return reduce(DataFrame.union, map(aggregate_view, names))
