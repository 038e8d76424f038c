"""Export dashboard data as JSON files.

Each export reads a single archive version with a single ``as_of``, writes to a new folder, and is published once
complete. A rerun therefore replaces the previous export atomically.
"""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial, reduce
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from edgetally.functions.numbers import array_sum
from edgetally.functions.times import as_utc
from edgetally.operators import dashboard
from edgetally.operators.periods import GRANULARITIES, PERIODS, validate_choices
from edgetally.sources.files import Folder
from edgetally.sources.json_lines import append_json, read_json
from edgetally.sources.scratch import ScratchFolder
from edgetally.sources.versions import Versions

# Fallback granularity for each (period, granularity) pair that would yield a single data point or thousands.
GRANULARITY_FALLBACKS = {
    ("day", "month"): "hour",
    ("quarter", "hour"): "day",
    ("semester", "hour"): "month",
    ("year", "hour"): "month",
    ("all", "hour"): "month",
}
CHOICES = [
    (period, unit)
    for period in PERIODS
    for unit in GRANULARITIES
    if (period, unit) not in GRANULARITY_FALLBACKS
]

ZONES_PER_SHARD = 256

_HOURLY_PERIODS = [period for period, granularity in CHOICES if granularity == "hour"]
_CHOICE_COLUMNS = ["period", "granularity"]
_DOCUMENT_PARTITION_COLUMNS = [*_CHOICE_COLUMNS, "shard"]
_INDEX_FILE = "_index.json"


def resolve_granularity(period: str, granularity: str) -> str:
    """Return the granularity to display, applying any fallback. Raise ``ValueError`` for unknown values."""
    validate_choices(period, PERIODS, "period")
    validate_choices(granularity, GRANULARITIES, "granularity")
    return GRANULARITY_FALLBACKS.get((period, granularity), granularity)


def export_reports(
    classified: DataFrame,
    zones: DataFrame | None,
    location: str,
    as_of: datetime,
    period: str = dashboard.DEFAULT_PERIOD,
    granularity: str = dashboard.DEFAULT_GRANULARITY,
) -> None:
    """Publish the five dashboard datasets of all zones for one period and granularity."""
    spark = classified.sparkSession
    granularity = resolve_granularity(period, granularity)
    datasets = {
        "summary": dashboard.summary(classified, as_of, period),
        "traffic": dashboard.traffic(classified, as_of, period, granularity),
        "top_blog": dashboard.top_posts(classified, as_of, period),
        "top_countries": dashboard.top_countries(classified, as_of, period),
        "health": dashboard.compute_health(classified, zones),
    }
    versions = Versions(spark, location)
    write_id = versions.new_write()

    @inheritable_thread_target(spark)
    def write_dataset(name: str) -> None:
        append_json(datasets[name], versions.data / f"{write_id}/{name}")

    with ThreadPoolExecutor(len(datasets)) as pool:
        list(pool.map(write_dataset, datasets))
    schemas = {name: df.schema.jsonValue() for name, df in datasets.items()}
    versions.publish(
        {"write": write_id, "as_of": as_utc(as_of).isoformat(), "schemas": schemas}
    )


def read_reports(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Read the datasets from the latest ``export_reports`` run, keyed by name."""
    versions = Versions(spark, location)
    manifest = versions.current
    return {
        name: read_json(
            spark,
            versions.data / f"{manifest['write']}/{name}",
            StructType.fromJson(schema),
        )
        for name, schema in manifest["schemas"].items()
    }


def list_records(reports: dict[str, DataFrame]) -> DataFrame:
    """Return one row per exported record with its zone, report, position, item and primary metric."""
    time_rank = row_number().over(Window.partitionBy("zone_id").orderBy("ts_ms"))
    report_columns = {
        "summary": ("rank", "category", "requests"),
        "traffic": (time_rank, col("ts_ms").cast("string"), "total"),
        "top_blog": ("rank", "path", "requests"),
        "top_countries": ("rank", "country", "requests"),
        "health": (lit(1), lit(""), "rows"),
    }
    report_dfs = [
        reports[name].select("zone_id", lit(name), *columns)
        for name, columns in report_columns.items()
    ]
    return reduce(DataFrame.union, report_dfs).toDF(
        "zone_id", "report", "position", "item", "value"
    )


def export_static_dashboard(
    classified: DataFrame,
    zones: DataFrame | None,
    location: str,
    as_of: datetime,
    zones_per_shard: int = ZONES_PER_SHARD,
) -> str:
    """Publish one JSON document per zone and supported (period, granularity) pair, and return the output folder.

    Each document is a line in ``period=P/granularity=G/shard=S``, where S is the zone ID modulo the shard count.
    The shard count scales with the number of zones to keep lookups small. ``_index.json`` records that count and
    each shard's files, so a static host needs neither a query server nor directory listings.
    """
    spark = classified.sparkSession
    versions = Versions(spark, location)
    write_id = versions.new_write()
    with ScratchFolder(spark) as scratch:
        aggregates = scratch.materialize(
            dashboard.preaggregate_facts(classified, as_of, _HOURLY_PERIODS[-1])
        )
        health = scratch.materialize(
            dashboard.compute_health_from_aggregates(aggregates, zones)
        )
        num_shards = max(1, ceil(health.count() / zones_per_shard))
        documents = _build_documents(classified, aggregates, health, as_of).withColumn(
            "shard", pmod("zone_id", num_shards)
        )
        sorted_df = documents.hint(
            "rebalance", *_DOCUMENT_PARTITION_COLUMNS
        ).sortWithinPartitions(*_DOCUMENT_PARTITION_COLUMNS, "zone_id")
        append_json(sorted_df, versions.data / write_id, _DOCUMENT_PARTITION_COLUMNS)
    export_folder = Folder(spark, versions.data / write_id)
    shard_files = defaultdict(list)
    for name in export_folder.find("*/*/*/*.json"):
        shard_files[name.rpartition("/")[0]].append(name)
    export_folder.create_json(
        _INDEX_FILE,
        {
            "as_of": as_utc(as_of).isoformat(),
            "shards": num_shards,
            "files": shard_files,
        },
    )
    versions.publish({"write": write_id, "schema": documents.schema.jsonValue()})
    return export_folder.uri


def _build_documents(
    classified: DataFrame, aggregates: DataFrame, health: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the dashboard documents. Arrays are bounded by ranking size or time buckets, not by traffic volume."""
    traffic = dashboard.traffic(aggregates, as_of, _HOURLY_PERIODS, "hour").union(
        dashboard.traffic(aggregates, as_of, PERIODS, ["day", "month"])
    )
    # Pair each dataset with the column that its array is sorted by.
    datasets = {
        "summary": (dashboard.summary(aggregates, as_of), "rank"),
        "traffic": (traffic, "ts_ms"),
        "top_blog": (dashboard.top_posts(classified, as_of), "rank"),
        "top_countries": (dashboard.top_countries(classified, as_of), "rank"),
        "health": (health, "rows"),
    }
    entries = [
        _to_document_entries(df, name, sort_column)
        for name, (df, sort_column) in datasets.items()
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), entries)
        .groupBy("zone_id", *_CHOICE_COLUMNS)
        .agg(*(sort_array(collect_list(name)).alias(name) for name in datasets))
        .withColumn("health", get("health", 0))
    )


def _to_document_entries(df: DataFrame, name: str, sort_column: str) -> DataFrame:
    """Pack each row into a struct and explode it across the supported (period, granularity) pairs it applies to."""
    entry = struct(
        sort_column, *df.drop(sort_column, "zone_id", *_CHOICE_COLUMNS).columns
    )
    for column, options in zip(_CHOICE_COLUMNS, (PERIODS, GRANULARITIES)):
        if column not in df.columns:
            df = df.withColumn(column, explode(lit(list(options))))
    is_supported = concat_ws(" by ", *_CHOICE_COLUMNS).isin(
        [" by ".join(choice) for choice in CHOICES]
    )
    return df.filter(is_supported).select(
        "zone_id", *_CHOICE_COLUMNS, entry.alias(name)
    )


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read all documents from the latest ``export_static_dashboard`` run."""
    versions = Versions(spark, location)
    return read_json(
        spark,
        versions.data / versions.current["write"],
        StructType.fromJson(versions.current["schema"]),
    )


def find_document(
    spark: SparkSession, location: str, zone_id: int, period: str, granularity: str
) -> dict | None:
    """Look up a zone's document by period and granularity, reading only its shard. Return None for an unknown zone."""
    versions = Versions(spark, location)
    export_folder = Folder(spark, versions.data / versions.current["write"])
    index = export_folder.read_json(_INDEX_FILE)
    granularity = resolve_granularity(period, granularity)
    files = index["files"].get(
        f"period={period}/granularity={granularity}/shard={zone_id % index['shards']}"
    )
    if not files:
        return None
    documents = read_json(
        spark,
        [export_folder / name for name in files],
        StructType.fromJson(versions.current["schema"]),
    )
    row = (
        documents.drop(*_DOCUMENT_PARTITION_COLUMNS)
        .filter(col("zone_id") == zone_id)
        .first()
    )
    return row.asDict(recursive=True) if row else None


def describe_documents(documents: DataFrame) -> DataFrame:
    """Summarize each document with its array sizes, total requests, and top post and country."""
    return documents.select(
        "zone_id",
        *_CHOICE_COLUMNS,
        array_size("summary").alias("summary_rows"),
        array_size("traffic").alias("traffic_rows"),
        array_size("top_blog").alias("blog_rows"),
        array_size("top_countries").alias("country_rows"),
        array_sum("traffic.total").alias("requests"),
        get("top_blog.path", 0).alias("top_path"),
        get("top_countries.country", 0).alias("top_country"),
        col("health.rows").alias("archive_rows"),
    )
