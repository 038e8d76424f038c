"""Shared writer for all of the library's Parquet output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from edgetally.session import default_settings

# Spark's default timestamp type, INT96, has no statistics, which prevents time filters from skipping row groups.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def write_parquet(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame as Parquet, failing if the location already exists."""
    with default_settings(df.sparkSession, _WRITE_SETTINGS):
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(location)
