"""Running totals over a streaming request log. Every request is counted, however late it arrives.

Totals are stored in tables and use exact weights, so sums do not depend on batch boundaries. Each table commits
the id of the last batch it applied, so a replayed batch is not double-counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from edgetally.functions.categories import DEFAULT_RULES, is_post_read, is_spam
from edgetally.functions.numbers import EXACT_WEIGHT_TYPE, exact_weight
from edgetally.functions.times import utc_day
from edgetally.jobs.derived import DAILY_TABLE_LAYOUT, ZONE_DAY_KEY
from edgetally.operators.dashboard import DASHBOARD_LIMIT
from edgetally.operators.lookups import lookup_by_keys
from edgetally.operators.ranking import rank_within_groups
from edgetally.operators.reports import SPLIT_COLUMNS, category_columns, classify
from edgetally.operators.rollup import fill_unknowns
from edgetally.operators.rules import Rules
from edgetally.sources.archive import DAILY
from edgetally.sources.scratch import materialize
from edgetally.sources.table import Layout, Table, by_hash
from edgetally.streaming.requests import start_log_job
from edgetally.streaming.runner import MicroBatch

BUCKETS = 8
"""Default number of hash partitions for tables keyed by zone or path."""

_REQUEST_KEY = ["request_id", "zone_id", "ts"]
_POST_KEY = ["zone_id", "path"]
_PATH_STATS_SCHEMA = "path string, first struct<ts timestamp, request_id bigint, zone_id bigint>, hits bigint, is_new boolean"


def start_daily_split(
    log: DataFrame,
    location: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
    layout: Layout = DAILY,
) -> StreamingQuery:
    """Maintain each zone's daily blog, site and spam request totals at ``location``, as unrounded sums of weights."""
    double_fields, exact_fields = (
        ", ".join(f"{name} {data_type}" for name in SPLIT_COLUMNS)
        for data_type in ("double", EXACT_WEIGHT_TYPE)
    )
    schema = f"zone_id bigint, d date, {double_fields}, weights struct<{exact_fields}>"
    daily_table = Table.open_or_create(
        log.sparkSession, location, schema, DAILY_TABLE_LAYOUT
    )

    def classify_and_weight(requests: DataFrame) -> DataFrame:
        weight = exact_weight(col("sample_interval")).alias("weight")
        return classify(fill_unknowns(requests), rules).select(
            *_REQUEST_KEY, "category", weight
        )

    def update_totals(batch: MicroBatch) -> None:
        if batch.is_in(daily_table):
            return
        increments = batch.rows.withColumns(
            {"d": utc_day("ts"), **category_columns("weight")}
        )
        affected_partitions = daily_table.partitions_of(increments)
        combined = increments.select(*ZONE_DAY_KEY, *SPLIT_COLUMNS).union(
            daily_table.read(affected_partitions).select(*ZONE_DAY_KEY, "weights.*")
        )
        weights = struct(*(F.sum(name).alias(name) for name in SPLIT_COLUMNS))
        sums = combined.groupBy(ZONE_DAY_KEY).agg(weights.alias("weights"))
        totals = sums.withColumns(
            {name: col("weights")[name].cast("double") for name in SPLIT_COLUMNS}
        )
        daily_table.write(totals, affected_partitions, batch_id=batch.id)

    return start_log_job(
        log, classify_and_weight, update_totals, location, every, layout
    )


def start_top_posts(
    log: DataFrame,
    location: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
    limit: int = DASHBOARD_LIMIT,
    buckets: int = BUCKETS,
    layout: Layout = DAILY,
) -> StreamingQuery:
    """Maintain a leaderboard of each zone's most-read posts at ``location``.

    Totals only increase, so a post can only enter the leaderboard in a batch that contains it. It is therefore enough
    to rank the previous leaderboard with the updated posts. A post that dropped off re-enters with its full total.
    """
    spark = log.sparkSession
    by_zone = by_hash("zone_id", buckets)
    schema = "zone_id bigint, rank int, path string, requests double"
    leaderboard = Table.open_or_create(
        spark, location, schema, Layout(by_zone, ("zone_id", "rank"))
    )
    post_totals = _MergeOnReadTotals(
        spark,
        f"{location}/posts",
        f"zone_id bigint, path string, weight {EXACT_WEIGHT_TYPE}",
        by_zone,
        _POST_KEY,
    )

    def select_post_reads(requests: DataFrame) -> DataFrame:
        weight = exact_weight(col("sample_interval")).alias("weight")
        return (
            classify(requests, rules)
            .filter(is_post_read())
            .select(*_REQUEST_KEY, "path", weight)
        )

    def update_leaderboard(batch: MicroBatch) -> None:
        combined = batch.rows.select(*_POST_KEY, "weight").unionByName(
            post_totals.before(batch)
        )
        totals = post_totals.record(
            batch, combined.groupBy(_POST_KEY).agg(F.sum("weight").alias("weight"))
        )
        changed = totals.select(
            *_POST_KEY, col("weight").cast("double").alias("requests")
        )
        affected_partitions = leaderboard.partitions_of(changed)
        unchanged = (
            leaderboard.read(affected_partitions)
            .drop("rank")
            .join(changed, _POST_KEY, "left_anti")
        )
        leaderboard.write(
            rank_within_groups(
                unchanged.unionByName(changed), ["zone_id"], "requests", ["path"], limit
            ),
            affected_partitions,
        )

    return start_log_job(
        log, select_post_reads, update_leaderboard, location, every, layout
    )


def start_new_path_alerts(
    log: DataFrame,
    facts: DataFrame,
    location: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
    buckets: int = BUCKETS,
    layout: Layout = DAILY,
) -> StreamingQuery:
    """Maintain an alert for each spam path in the log that is not in ``facts``. Read them with ``read_alerts``.

    The archive is read once at startup, and each path is looked up only in the first batch that contains it.
    """
    known_paths = materialize(
        classify(facts, rules)
        .filter(is_spam())
        .select("path")
        .distinct()
        .sortWithinPartitions("path")
    )
    path_stats = _MergeOnReadTotals(
        log.sparkSession,
        location,
        _PATH_STATS_SCHEMA,
        by_hash("path", buckets),
        ["path"],
    )

    def select_spam_requests(requests: DataFrame) -> DataFrame:
        return (
            classify(fill_unknowns(requests), rules)
            .filter(is_spam())
            .select(*_REQUEST_KEY, "path")
        )

    def update_alerts(batch: MicroBatch) -> None:
        hits = batch.rows.select(
            "path",
            struct("ts", "request_id", "zone_id").alias("first"),
            lit(1).alias("hits"),
        )
        changed = batch.scratch.materialize(
            hits.unionByName(path_stats.before(batch), allowMissingColumns=True)
            .groupBy("path")
            .agg(
                F.min("first").alias("first"),
                F.sum("hits").alias("hits"),
                F.max("is_new").alias("is_new"),
            )
        )
        matched_paths = lookup_by_keys(
            known_paths, changed.filter(col("is_new").isNull()), ["path"]
        ).withColumn("known", lit(True))
        flagged_paths = changed.join(matched_paths, "path", "left").withColumn(
            "is_new", coalesce("is_new", isnull("known"))
        )
        path_stats.record(batch, flagged_paths)

    return start_log_job(
        log, select_spam_requests, update_alerts, location, every, layout
    )


def read_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per new scanner path, with its first request and running hit count."""
    alerts = _get_latest_records(
        Table.open(spark, location).read().filter("is_new"), ["path"]
    )
    first_request = col("first")
    return alerts.select(
        "path",
        first_request["ts"].alias("first_seen"),
        first_request["zone_id"].alias("first_zone_id"),
        "hits",
    )


class _MergeOnReadTotals:
    """Totals with too many keys to rewrite. Batches append changed totals, and reads take the latest record per key."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_by: dict,
        key: Sequence[str],
    ):
        self._table = Table.open_or_create(
            spark, location, f"{schema}, batch_id bigint", Layout(partition_by, key)
        )
        self._key = key

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return the totals for the batch's keys as of the previous batch."""
        records = self._table.read(self._table.partitions_of(batch.rows)).filter(
            col("batch_id") < batch.id
        )
        if self._table.partitions:
            records = _get_latest_records(
                lookup_by_keys(records, batch.rows, self._key), self._key
            )
        return records.drop("batch_id")

    def record(self, batch: MicroBatch, totals: DataFrame) -> DataFrame:
        records = batch.scratch.materialize(
            totals.withColumn("batch_id", lit(batch.id))
        )
        if not batch.is_in(self._table):
            self._table.write(
                records,
                thin_out=lambda df: _get_latest_records(df, self._key),
                batch_id=batch.id,
            )
        return records


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    latest_record = max_by(struct(*df.drop(*key).columns), "batch_id").alias("entry")
    return df.groupBy(*key).agg(latest_record).select(*key, "entry.*")
