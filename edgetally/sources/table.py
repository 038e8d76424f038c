"""Partitioned Parquet tables with atomic commits that rewrite only the affected partitions."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, expr, lit
from pyspark.sql.types import StructType

from edgetally.schemas import PARTITION_BUCKET, PARTITION_DAY, PARTITION_HOUR
from edgetally.sources.parquet import write_parquet
from edgetally.sources.versions import Versions

MAX_APPENDS = 32
"""Number of appends after which the next write compacts a partition, to keep small files from accumulating."""


@dataclass(frozen=True)
class Layout:
    """A table's partition columns, mapped to their SQL expressions, and the sort order within each file."""

    partition_by: Mapping[str, str] = field(default_factory=dict)
    sort_by: Sequence[str] = ()

    def with_partition_columns(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: expr(sql) for name, sql in self.partition_by.items()}
        )

    def partition_name(self) -> Column:
        """Return a column expression for the name of each row's partition."""
        return concat_ws(
            "/",
            *(
                concat(lit(f"{name}="), expr(sql))
                for name, sql in self.partition_by.items()
            ),
        )

    def write(self, rows: DataFrame, location: str, rebalance: bool = True) -> None:
        """Write the rows to a new folder using this layout.

        Rebalancing writes each small partition as one file and splits large partitions across tasks. The shuffle
        can be skipped for rows read directly from a table with the same layout.
        """
        partition_columns = list(self.partition_by)
        rows = self.with_partition_columns(rows)
        if rebalance:
            rows = rows.hint("rebalance", *partition_columns)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *self.sort_by)
        write_parquet(rows, location, partition_columns)


def by_day(timestamp_col: str) -> dict[str, str]:
    return {
        PARTITION_DAY: f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    }


def by_hour(timestamp_col: str) -> dict[str, str]:
    return by_day(timestamp_col) | {
        PARTITION_HOUR: f"int(pmod(floor(unix_seconds({timestamp_col}) / 3600), 24))"
    }


def by_month(timestamp_col: str) -> dict[str, str]:
    return {PARTITION_DAY: f"last_day({by_day(timestamp_col)[PARTITION_DAY]})"}


def by_hash(column: str, buckets: int) -> dict[str, str]:
    return {PARTITION_BUCKET: f"pmod(xxhash64({column}), {buckets})"}


class Table:
    """A snapshot of a table at the time it was opened, plus any changes committed through this instance."""

    def __init__(self, spark: SparkSession, versions: Versions):
        self.spark = spark
        self.location = versions.location
        self.layout = Layout(**versions.current["layout"])
        self._versions = versions

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Open an existing, possibly empty, table. Raises ``NotPublishedError`` if it does not exist."""
        return cls(spark, Versions(spark, location))

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        layout: Layout = Layout(),
    ) -> Self:
        """Open a table, creating it if needed. ``schema`` and ``layout`` apply only to a new table."""
        versions = Versions(spark, location)
        if not versions.number:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            versions.publish(
                {
                    "schema": _serialize_schema(schema),
                    "layout": asdict(layout),
                    "properties": {},
                    "partitions": {},
                }
            )
        return cls(spark, versions)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._versions.current["schema"])

    @property
    def properties(self) -> dict[str, Any]:
        """Metadata committed atomically with the data, such as a stream's offset."""
        return self._versions.current["properties"]

    @property
    def partitions(self) -> set[str]:
        return set(self._writes_by_partition)

    @property
    def _writes_by_partition(self) -> dict[str, list[str]]:
        return self._versions.current["partitions"]

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including partition columns to allow partition pruning."""
        folders = self._folders(self.partitions if partitions is None else partitions)
        if not folders:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            ]
            return self.layout.with_partition_columns(
                self.spark.range(0).select(null_columns).limit(0)
            )
        data_dir = self._versions.data
        reader = self.spark.read.schema(self.schema).option("basePath", data_dir.uri)
        rows = reader.parquet(*(data_dir / folder for folder in folders))
        return rows.select(*self.schema.names, *self.layout.partition_by)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self.scan(partitions).select(self.schema.names)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the existing partitions that the rows belong to.

        Only distinct partition names are collected to the driver, so the layout bounds the result size.
        """
        if not self.partitions:
            return set()
        partition_names = rows.select(self.layout.partition_name()).distinct().collect()
        return self.partitions & {name for (name,) in partition_names}

    def write(
        self,
        rows: DataFrame,
        replacing: Collection[str] = (),
        thin_out: Callable[[DataFrame], DataFrame] = lambda df: df,
        rebalance: bool = True,
        **properties: Any,
    ) -> None:
        """Atomically drop the partitions in ``replacing``, append the rows and set the properties.

        When the write compacts fragmented partitions, ``thin_out`` can filter out their obsolete rows.
        """
        fragmented = {
            name
            for name, writes in self._writes_by_partition.items()
            if len(writes) >= MAX_APPENDS
        }
        rows = rows.to(self.schema)
        if partitions_to_compact := fragmented - set(replacing):
            rows = rows.unionByName(thin_out(self.read(partitions_to_compact)))
        self._publish(rows, fragmented | set(replacing), properties, rebalance)

    def overwrite(
        self, rows: DataFrame, rebalance: bool = True, **properties: Any
    ) -> None:
        """Overwrite the table's data and schema with those of ``rows``."""
        self._publish(rows, self.partitions, properties, rebalance)

    def widen(self, schema: StructType, **properties: Any) -> None:
        """Evolve the table to a schema with additional columns, which are read as null from existing files."""
        changes = {
            "schema": _serialize_schema(schema),
            "properties": self.properties | properties,
        }
        self._versions.publish(self._versions.current | changes)

    def replace(self, keys: DataFrame, rows: DataFrame, **properties: Any) -> None:
        """Delete existing rows that match a row of ``keys`` on all of its columns, and insert ``rows``.

        The partition columns must be derivable from ``keys``. It is evaluated twice, so it should be cheap to compute.
        """
        affected_partitions = self.partitions_of(keys)
        retained_df = self.read(affected_partitions).join(
            keys, keys.columns, "left_anti"
        )
        self.write(retained_df.unionByName(rows), affected_partitions, **properties)

    def upsert(self, rows: DataFrame, key: Sequence[str], **properties: Any) -> None:
        self.replace(rows.select(*key), rows, **properties)

    def is_current(self) -> bool:
        return self._versions.is_newest()

    def folders(self, partition: str) -> list[str]:
        return [self._versions.data / folder for folder in self._folders([partition])]

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by this version. They can be deleted once no running job needs them."""
        temp_folders = self._versions.data.find("write=*/_temporary")
        unreferenced_folders = {*self._stored_folders("write=*"), *temp_folders} - set(
            self._folders(self.partitions)
        )
        return [self._versions.data / folder for folder in sorted(unreferenced_folders)]

    def _folders(self, partitions: Collection[str]) -> list[str]:
        writes = self._writes_by_partition
        return [
            f"{write}/{name}".rstrip("/")
            for name in sorted(partitions)
            for write in writes.get(name, ())
        ]

    def _stored_folders(self, write: str) -> list[str]:
        return self._versions.data.find(
            "/".join([write, *(f"{name}=*" for name in self.layout.partition_by)])
        )

    def _publish(
        self,
        rows: DataFrame,
        replacing: Collection[str],
        properties: Mapping[str, Any],
        rebalance: bool = True,
    ) -> None:
        write_dir = self._versions.new_write()
        self.layout.write(rows, self._versions.data / write_dir, rebalance)
        partitions = {
            name: self._writes_by_partition[name]
            for name in self.partitions - set(replacing)
        }
        for folder in self._stored_folders(write_dir):
            name = folder.partition("/")[2]
            partitions[name] = [*partitions.get(name, ()), write_dir]
        changes = {
            "schema": _serialize_schema(rows.schema),
            "properties": {**self.properties, **properties},
            "partitions": dict(sorted(partitions.items())),
        }
        self._versions.publish(self._versions.current | changes)


def _serialize_schema(schema: StructType) -> dict[str, Any]:
    return schema.toNullable().jsonValue()


def overwrite_table(
    rows: DataFrame, location: str, layout: Layout = Layout()
) -> DataFrame:
    """Create or overwrite a table with ``rows`` and read it back."""
    table = Table.open_or_create(rows.sparkSession, location, rows.schema, layout)
    table.overwrite(rows)
    return table.read()
