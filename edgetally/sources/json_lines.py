"""JSON Lines I/O that preserves null fields and writes UTC timestamps with microsecond precision."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def append_json(df: DataFrame, location: str, partition_by: Sequence[str] = ()) -> None:
    df.write.mode("append").options(**_WRITE_OPTIONS).partitionBy(*partition_by).json(
        location
    )


def read_json(
    spark: SparkSession, location: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read JSON Lines, failing on records that don't match the schema instead of returning null rows."""
    return spark.read.schema(schema).json(location, mode="FAILFAST")
