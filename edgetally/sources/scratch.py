"""Materialize intermediate results on shared storage so that they survive executor loss."""

import uuid
from pathlib import Path
from typing import Self

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from edgetally.session import SMALL_ARROW_BATCHES, default_settings, is_single_machine
from edgetally.sources.files import Folder
from edgetally.sources.parquet import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MATERIALIZE_SETTINGS = {
    # Upstream shuffle files are no longer needed once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_ARROW_BATCHES,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    In local mode, falls back to the session's temporary directory, which Spark cleans up.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{Path(SparkFiles.getRootDirectory()).as_posix()}"


class ScratchFolder:
    """A unique temporary folder under the shared checkpoint directory.

    It is deleted on exit from a ``with`` block, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(
            spark, f"{get_checkpoint_dir(spark)}/edgetally-{uuid.uuid4().hex}"
        )
        self._folder.filesystem.mkdirs(self._folder.hadoop_path)
        self._folder.filesystem.deleteOnExit(self._folder.hadoop_path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.filesystem.cancelDeleteOnExit(self._folder.hadoop_path)
        self._folder.filesystem.delete(self._folder.hadoop_path, True)

    def __truediv__(self, name: str) -> str:
        return self._folder / name

    def discard(self, location: str) -> None:
        """Delete a path in this scratch folder before final cleanup. Raises ``ValueError`` for paths outside it."""
        target = Folder(self._spark, location)
        if not target.uri.startswith(self._folder / ""):
            raise ValueError(f"{location} is not in this scratch folder")
        target.filesystem.delete(target.hadoop_path, True)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame and read it back, truncating lineage and giving the optimizer accurate size statistics."""
        location = self / uuid.uuid4().hex
        with default_settings(df.sparkSession, _MATERIALIZE_SETTINGS):
            write_parquet(df, location)
        return self._spark.read.schema(df.schema).parquet(location)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a lazy result depends on. Its files are retained until the application ends."""
    return ScratchFolder(df.sparkSession).materialize(df)
