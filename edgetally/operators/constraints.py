"""Check the archive's not-null and primary-key constraints, which Parquet itself cannot enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, isnull, zeroifnull

from edgetally.functions.times import is_whole_hour
from edgetally.schemas import FACT_COLUMNS, FACT_KEY


def count_violations(
    facts: DataFrame, is_allowed_time: Column | bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows with a null, rows that duplicate a key, and rows whose ``ts`` is not an allowed whole hour."""
    has_null = greatest(*(isnull(column) for column in FACT_COLUMNS))
    per_key = facts.groupBy(FACT_KEY).agg(
        count_if(has_null).alias("null_rows"),
        (count("*") - 1).alias("surplus_rows"),
        count_if(~(is_whole_hour("ts") & is_allowed_time)).alias("stray_rows"),
    )
    violation_columns = ("null_rows", "surplus_rows", "stray_rows")
    return per_key.groupBy(*by).agg(
        *(zeroifnull(F.sum(column)).alias(column) for column in violation_columns)
    )
