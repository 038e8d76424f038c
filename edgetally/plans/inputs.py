"""The as-of time and input readers shared by all plans."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from edgetally.functions.categories import (
    BLOG,
    DEFAULT_RULES,
    Rule,
    category_pushdown_filter,
)
from edgetally.functions.times import as_utc
from edgetally.limits import RETENTION_DAYS
from edgetally.operators.chunks import parse_chunks, store_chunks
from edgetally.operators.reports import classify
from edgetally.schemas import FACT_COLUMNS, INPUT_SCHEMAS
from edgetally.sources.archive import import_facts, choose_layout
from edgetally.sources.files import Folder
from edgetally.sources.inputs import locate_input, read_input, read_responses
from edgetally.sources.scratch import ScratchFolder
from edgetally.sources.table import Layout, Table

AS_OF_SETTING = "spark.edgetally.asOf"
DEFAULT_AS_OF = datetime(2024, 1, 31, tzinfo=UTC)

LIVE_ARCHIVE = "archive"
"""Name of the loader-maintained archive in the input folder. If present, it is read instead of ``requests_hourly``."""

RULES_FILE = "rules.json"
"""Name of the ordered rule list in the input folder. If present, it replaces the default rules."""


def as_of(spark: SparkSession) -> datetime:
    """Return the as-of time for plans. It comes from config, not the system clock, so runs are reproducible."""
    configured_time = spark.conf.get(AS_OF_SETTING, None)
    return (
        as_utc(datetime.fromisoformat(configured_time))
        if configured_time
        else DEFAULT_AS_OF
    )


def facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fact rows. For a live archive, include its partition columns so time filters can prune partitions."""
    if archive := _open_live_archive(spark, folder):
        return archive.scan().select(*FACT_COLUMNS, *archive.layout.partition_by)
    return read_input(spark, folder, "requests_hourly")


def load_current_rules(spark: SparkSession, folder: str) -> Sequence[Rule]:
    input_folder = Folder(spark, folder)
    return (
        [Rule(**rule) for rule in input_folder.read_json(RULES_FILE)]
        if input_folder.has(RULES_FILE)
        else DEFAULT_RULES
    )


def read_classified_facts(spark: SparkSession, folder: str) -> DataFrame:
    return classify(facts(spark, folder), load_current_rules(spark, folder))


def read_classified_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_classified_facts``, with a pushdown filter for plans that only use blog rows."""
    rules = load_current_rules(spark, folder)
    return classify(
        facts(spark, folder).filter(category_pushdown_filter(BLOG, rules)), rules
    )


def request_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "request_log")


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "zones")


def landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return _read_response_table(spark, folder, "landed_responses")


def probe_responses(spark: SparkSession, folder: str) -> DataFrame:
    return _read_response_table(spark, folder, "probe_responses")


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return parse_chunks(landed_responses(spark, folder))


def materialize_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the parsed chunks in a scratch folder, for plans that need their groups."""
    return store_chunks(landed_responses(spark, folder), ScratchFolder(spark))


def copy_archive(
    spark: SparkSession, folder: str, scratch: ScratchFolder | None = None
) -> Table:
    """Copy the archive to a scratch folder, for plans that modify it."""
    return import_facts(
        facts(spark, folder),
        (scratch or ScratchFolder(spark)) / "archive",
        get_archive_layout(spark, folder),
    )


def get_archive_layout(spark: SparkSession, folder: str) -> Layout:
    """Return the table layout for a full copy of the archive."""
    archive = _open_live_archive(spark, folder)
    return (
        archive.layout
        if archive
        else choose_layout(_size_in_bytes(spark, folder, "requests_hourly"))
    )


def get_feed_layout(spark: SparkSession, folder: str, table_name: str) -> Layout:
    """Return the table layout for a new archive loaded from the request log or landed responses."""
    return choose_layout(_size_in_bytes(spark, folder, table_name), RETENTION_DAYS)


def _open_live_archive(spark: SparkSession, folder: str) -> Table | None:
    return (
        Table.open(spark, f"{folder}/{LIVE_ARCHIVE}")
        if Folder(spark, folder).has(LIVE_ARCHIVE)
        else None
    )


def _read_response_table(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    location, file_format = locate_input(spark, folder, table_name)
    return read_responses(spark, location, INPUT_SCHEMAS[table_name], file_format)


def _size_in_bytes(spark: SparkSession, folder: str, table_name: str) -> int:
    location, _ = locate_input(spark, folder, table_name)
    return Folder(spark, location).size_in_bytes()
