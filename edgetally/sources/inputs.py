"""Readers for input tables, each a file or folder named ``<table>.parquet`` or ``<table>.json`` (JSON Lines)."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from edgetally.schemas import INPUT_SCHEMAS
from edgetally.session import fixed_task_count
from edgetally.sources.files import Folder

# Read JSON recursively and fail on records that don't match the schema instead of returning null rows.
_READ_OPTIONS = {"json": {"recursiveFileLookup": "true", "mode": "FAILFAST"}}
_MIN_BYTES_PER_TASK = 64 * 2**10
_MIN_BYTES_PER_SPLIT = 16 * 2**20
_BATCH_BYTES_PER_TASK = 256 * 2**20
# By default, Spark silently skips files that are more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "100000000d"


def locate_input(spark: SparkSession, folder: str, table: str) -> tuple[str, str]:
    """Return the input table's location and file format."""
    file_format = "json" if Folder(spark, folder).has(f"{table}.json") else "parquet"
    return f"{folder}/{table}.{file_format}", file_format


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    location, file_format = locate_input(spark, folder, table)
    return read_files(spark, location, INPUT_SCHEMAS[table], file_format)


def stream_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    location, file_format = locate_input(spark, folder, table)
    return stream_files(spark, location, INPUT_SCHEMAS[table], file_format)


def read_files(
    spark: SparkSession,
    location: str | list[str],
    schema: str,
    file_format: str = "parquet",
) -> DataFrame:
    return spark.read.load(
        location, file_format, schema, **_READ_OPTIONS.get(file_format, {})
    )


def read_responses(
    spark: SparkSession, location: str, schema: str, file_format: str = "json"
) -> DataFrame:
    """Read raw responses, repartitioning if needed so that ``body`` can be parsed in parallel."""
    return repartition_for_parallelism(read_files(spark, location, schema, file_format))


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame read directly from files ahead of compute-heavy processing.

    Spark assigns a small file to a single task regardless of its uncompressed size, so an input with only a few small
    files is redistributed across cores. Inputs with at least one file or split per core, which includes all large
    inputs, are returned unchanged.
    """
    spark = df.sparkSession
    files = df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(files) >= cores:
        return df
    total_bytes = sum(Folder(spark, unquote(file)).size_in_bytes() for file in files)
    num_tasks = min(cores, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > len(files) and total_bytes < cores * _MIN_BYTES_PER_SPLIT
        else df
    )


def stream_files(
    spark: SparkSession,
    location: str,
    schema: str,
    file_format: str = "parquet",
    batch_files: int | None = None,
) -> DataFrame:
    """Stream files as they arrive in a folder, regardless of their modification time.

    Each micro-batch is limited to ``batch_files`` files if given, or to a fixed number of bytes per task otherwise.
    A large backlog is therefore processed incrementally, and an interruption loses only the current batch's work.
    """
    parent, _, name = Folder(spark, location).uri.rpartition("/")
    if Folder(spark, f"{parent}/").is_file(name):
        # The file stream source accepts a directory or a glob pattern, but not a single file path.
        location = f"{parent}/{{{name}}}"
    reader = spark.readStream.options(
        maxFileAge=_UNLIMITED_FILE_AGE, **_READ_OPTIONS.get(file_format, {})
    )
    if batch_files:
        reader = reader.option("maxFilesPerTrigger", batch_files)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", fixed_task_count(spark) * _BATCH_BYTES_PER_TASK
        )
    return reader.load(location, file_format, schema)
