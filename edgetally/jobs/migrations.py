"""Versioned schema migrations and estimate recomputation for the stored archive."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgetally.operators.sampling import find_stale_estimates, with_recomputed_estimates
from edgetally.schemas import SAMPLED_FIELDS, Metric
from edgetally.sources.archive import ADDED_COLUMNS, METRICS, get_collected_metrics
from edgetally.sources.table import Table

SCHEMA_VERSION = "schema_version"


@dataclass(frozen=True)
class Migration:
    """A schema migration that adds ``column``.

    ``fill`` is a SQL expression that backfills existing rows and batches without the column; the default is null.
    ``field`` is the numeric field of a sampled group, such as ``sum.visits``, to request and store in it from then on.
    """

    number: int
    column: str
    data_type: str
    fill: str | None = None
    field: str | None = None

    def __post_init__(self) -> None:
        if self.field is None:
            return
        is_valid_path = all(name.isidentifier() for name in self.field.split("."))
        has_prefix_conflict = any(
            self.field.startswith(f"{path}.") or path.startswith(f"{self.field}.")
            for path in SAMPLED_FIELDS
        )
        if has_prefix_conflict or not is_valid_path:
            raise ValueError(
                f"migration {self.number}: {self.field!r} cannot be a number in a group"
            )


STANDARD_MIGRATIONS = (
    # Bandwidth with the same sampling correction as request counts.
    Migration(1, "est_bytes", "bigint", fill="rint(bytes * sample_interval)"),
    # A newly collected metric. Historical rows stay null because the value is unknown, not 0.
    Migration(2, "visits", "bigint", field="sum.visits"),
)


def migrate(
    archive: Table, migrations: Sequence[Migration] = STANDARD_MIGRATIONS
) -> list[Migration]:
    """Apply pending migrations to the archive and return them.

    The archive is rewritten once if any of them has a ``fill``; otherwise only metadata changes. Readers see the old
    schema until all hours are migrated, and an interrupted run leaves the archive unchanged.
    """
    if [migration.number for migration in migrations] != list(
        range(1, len(migrations) + 1)
    ):
        raise ValueError(
            "migrations must be numbered from 1, in order and without gaps"
        )
    pending = list(migrations[archive.properties.get(SCHEMA_VERSION, 0) :])
    if not pending:
        return []
    df = archive.read()
    added_columns = dict(archive.properties.get(ADDED_COLUMNS, {}))
    for migration in pending:
        if migration.column.lower() in map(str.lower, df.columns):
            raise ValueError(
                f"migration {migration.number} would overwrite the column {migration.column}"
            )
        added_columns[migration.column] = (
            f"try_cast({migration.fill or 'NULL'} AS {migration.data_type})"
        )
        df = df.withColumn(migration.column, expr(added_columns[migration.column]))
    metrics = [
        Metric(migration.column, migration.data_type, migration.field)
        for migration in pending
        if migration.field
    ]
    properties = {
        SCHEMA_VERSION: len(migrations),
        ADDED_COLUMNS: added_columns,
        METRICS: get_collected_metrics(archive) + metrics,
    }
    if any(migration.fill for migration in pending):
        archive.overwrite(df, rebalance=False, **properties)
    else:
        archive.widen(df.schema, **properties)
    return pending


def recompute_estimates(facts: DataFrame, target_table: Table) -> DataFrame:
    """Overwrite ``target_table`` with the facts after recomputing their estimates, and return the rows that changed.

    ``facts`` may be read from the target table itself.
    """
    target_table.write(
        with_recomputed_estimates(facts), replacing=target_table.partitions
    )
    return find_stale_estimates(facts)
