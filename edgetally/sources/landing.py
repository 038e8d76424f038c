"""The landing folder for raw responses: one record per fetched chunk, with its run and time window.

Spark may recompute a DataFrame, and the service may return a different response each time. Responses are therefore
persisted here first, and all downstream steps read the stored copy.
"""

import re
from collections.abc import Callable
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edgetally.functions.times import format_folder_timestamp
from edgetally.schemas import LANDED_RESPONSES_SCHEMA
from edgetally.sources.files import Folder
from edgetally.sources.inputs import (
    repartition_for_parallelism,
    read_files,
    read_responses,
)
from edgetally.sources.json_lines import append_json

Source = Callable[[DataFrame], DataFrame]
"""Takes planned chunks and returns those that received a response, with ``landed_at`` and ``body`` added."""

REQUEST_KEY = ["run_seq", "zone_id", "chunk_since", "chunk_until"]


def get_attempt_folder(landing_dir: str, started_at: datetime) -> str:
    """Return a separate landing folder for a collector attempt, so it never rereads earlier attempts' responses."""
    return f"{landing_dir}/{format_folder_timestamp(started_at)}"


def read_landed(
    spark: SparkSession, location: str, file_format: str = "json"
) -> DataFrame:
    return read_responses(spark, location, LANDED_RESPONSES_SCHEMA, file_format)


def list_landed_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the folder's current files, returning ``file``, ``size`` and ``modified`` columns."""
    metadata_df = spark.read.load(
        location, "binaryFile", recursiveFileLookup="true"
    ).select("_metadata.*")
    return metadata_df.select("file_path", "file_size", "file_modification_time").toDF(
        "file", "size", "modified"
    )


def read_landed_files(
    spark: SparkSession, files: list[str], file_format: str = "json"
) -> DataFrame:
    """Read responses from the given ``list_landed_files`` paths, adding each row's source ``file``."""
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files]
    df = read_files(spark, paths, LANDED_RESPONSES_SCHEMA, file_format).withColumn(
        "file", col("_metadata.file_path")
    )
    return repartition_for_parallelism(df)


def fetch_chunks(chunks: DataFrame, source: Source, location: str) -> DataFrame:
    """Request each chunk that has not landed yet once, persist the responses and return all landed responses.

    Calling this again after an interruption or failed requests fetches only the missing chunks.
    """
    spark = chunks.sparkSession
    if Folder(spark, location).find_last("*.json"):
        chunks = chunks.join(read_landed(spark, location), REQUEST_KEY, "left_anti")
    append_json(
        source(chunks).select(*REQUEST_KEY, "chunk_total", "landed_at", "body"),
        location,
    )
    return read_landed(spark, location)


def with_responses(chunks: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Left join planned chunks to their responses, adding an ``answered`` flag and the response ``body``."""
    responses = landed_df.select(*REQUEST_KEY, "landed_at", "body")
    joined_df = chunks.join(responses, REQUEST_KEY, "left")
    return joined_df.select(
        *chunks.columns, joined_df["landed_at"].isNotNull().alias("answered"), "body"
    )


def recorded_source(recorded_df: DataFrame) -> Source:
    """Return a source that serves previously landed responses, for replaying a collection offline."""
    responses = recorded_df.select(*REQUEST_KEY, "landed_at", "body").dropDuplicates(
        REQUEST_KEY
    )
    return lambda chunks: chunks.join(responses, REQUEST_KEY)
