"""Self-contained backups: the archive as plain Parquet, with everything needed to restore it."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from edgetally.functions.categories import DEFAULT_RULES, Rule
from edgetally.functions.times import as_utc, format_folder_timestamp
from edgetally.jobs.views import VIEWS, publish_views
from edgetally.operators.rules import Rules
from edgetally.schemas import PARTITION_COLUMNS
from edgetally.sources.archive import DAILY
from edgetally.sources.files import Folder
from edgetally.sources.parquet import write_parquet
from edgetally.sources.table import Layout, Table

_DATA_DIR = "data"
_DEFINITIONS_FILE = "definitions.json"
_RULES_DIR = "rules"

# Archive state stored outside the fact table. Without "owners", a stale run could overwrite a newer run's hour.
_SIDE_TABLES = (
    "owners",
    "run_log",
    "fallback",
    "fallback/failures",
    "imported_hours",
    "import_set_aside",
)


@dataclass(frozen=True)
class SavedTable:
    rows: DataFrame
    layout: Layout
    properties: dict[str, Any]


@dataclass(frozen=True)
class Snapshot:
    name: str
    as_of: datetime
    rules: Rules
    views: dict[str, dict]
    facts: SavedTable
    side_tables: dict[str, SavedTable]


def back_up(
    archive: Table, backup_root: str, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> str:
    """Snapshot the current version of a stored archive and its side tables.

    A load commits the owners table after the facts, so the owners table is opened first. If a load finishes in
    between, the snapshot treats it as incomplete; an incomplete load is never recorded as complete.
    """

    def read_table(location: str) -> SavedTable:
        table = Table.open(archive.spark, location)
        return SavedTable(table.scan(), table.layout, table.properties)

    folder = Folder(archive.spark, archive.location)
    side_tables = {
        name: read_table(folder / name)
        for name in _SIDE_TABLES
        if folder.has(f"{name}/versions")
    }
    facts = read_table(archive.location)
    return take_snapshot(
        facts.rows,
        backup_root,
        as_of,
        rules,
        facts.layout,
        facts.properties,
        side_tables,
    )


def take_snapshot(
    facts: DataFrame,
    backup_root: str,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
    layout: Layout = DAILY,
    properties: dict[str, Any] | None = None,
    side_tables: Mapping[str, SavedTable] | None = None,
) -> str:
    """Write a snapshot to a folder named after ``as_of`` under ``backup_root``, and return the folder's URI.

    An existing folder is never written to. The definitions file is written last and marks the snapshot as complete.
    """
    folder = Folder(
        facts.sparkSession, f"{backup_root}/{format_folder_timestamp(as_of)}"
    )
    if folder.find_last("*"):
        raise FileExistsError(f"there is already a snapshot at {folder.uri}")
    if isinstance(rules, DataFrame):
        write_parquet(rules, folder / _RULES_DIR)
    definitions = {
        "as_of": as_utc(as_of).isoformat(),
        "rules": (
            None if isinstance(rules, DataFrame) else [asdict(rule) for rule in rules]
        ),
        "views": VIEWS,
        **_save_table(SavedTable(facts, layout, properties or {}), folder / _DATA_DIR),
        "side_tables": {
            name: _save_table(table, folder / f"{name}/{_DATA_DIR}")
            for name, table in (side_tables or {}).items()
        },
    }
    folder.create_json(_DEFINITIONS_FILE, definitions)
    return folder.uri


def open_snapshot(spark: SparkSession, location: str) -> Snapshot:
    folder = Folder(spark, location)
    if not folder.is_file(_DEFINITIONS_FILE):
        raise FileNotFoundError(f"there is no complete snapshot at {location}")
    definitions = folder.read_json(_DEFINITIONS_FILE)

    def read_table(name: str, metadata: dict[str, Any]) -> SavedTable:
        df = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            folder / name
        )
        return SavedTable(df, Layout(**metadata["layout"]), metadata["properties"])

    inline_rules = definitions["rules"]
    return Snapshot(
        name=folder.uri.rpartition("/")[2],
        as_of=datetime.fromisoformat(definitions["as_of"]),
        rules=(
            spark.read.parquet(folder / _RULES_DIR)
            if inline_rules is None
            else [Rule(**rule) for rule in inline_rules]
        ),
        views=definitions["views"],
        facts=read_table(_DATA_DIR, definitions),
        side_tables={
            name: read_table(f"{name}/{_DATA_DIR}", metadata)
            for name, metadata in definitions.get("side_tables", {}).items()
        },
    )


def restore_views(snapshot: Snapshot) -> list[str]:
    """Register the table and views directly from the snapshot, using its saved rules and ``as_of``."""
    return publish_views(
        snapshot.facts.rows, snapshot.as_of, snapshot.rules, snapshot.views
    )


def restore_archive(snapshot: Snapshot, location: str) -> Table:
    """Restore the snapshot to a writable archive. The target archive must be empty.

    The facts are written last, so an interrupted restore is safe to retry.
    """
    if _open_restore_target(snapshot.facts, location).partitions:
        raise FileExistsError(f"there is already an archive at {location}")
    for name, saved_table in snapshot.side_tables.items():
        _restore_table(saved_table, f"{location}/{name}")
    return _restore_table(snapshot.facts, location)


def _save_table(table: SavedTable, location: str) -> dict[str, Any]:
    is_partitioned = set(table.layout.partition_by) <= set(table.rows.columns)
    df = table.rows.drop(*PARTITION_COLUMNS)
    table.layout.write(df, location, rebalance=not is_partitioned)
    return {
        "schema": df.schema.jsonValue(),
        "layout": asdict(table.layout),
        "properties": table.properties,
    }


def _open_restore_target(saved_table: SavedTable, location: str) -> Table:
    schema = saved_table.rows.drop(*PARTITION_COLUMNS).schema
    return Table.open_or_create(
        saved_table.rows.sparkSession, location, schema, saved_table.layout
    )


def _restore_table(saved_table: SavedTable, location: str) -> Table:
    table = _open_restore_target(saved_table, location)
    table.overwrite(
        saved_table.rows.drop(*PARTITION_COLUMNS),
        rebalance=False,
        **saved_table.properties,
    )
    return table
