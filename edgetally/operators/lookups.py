"""Helpers for broadcasting small tables and looking up keys in large ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, lit, struct

_MAX_PUSHDOWN_KEYS = 1_000


def is_small(df: DataFrame, max_rows: int) -> bool:
    """Check whether ``df`` has at most ``max_rows`` rows, without running a full count."""
    return len(df.select(lit(True)).take(max_rows + 1)) <= max_rows


def as_struct_array(df: DataFrame) -> Column:
    """Return all rows as one array of structs. The table must be bounded by construction or checked with ``is_small``."""
    return df.agg(collect_list(struct(*df.columns))).scalar()


def lookup_by_keys(
    df: DataFrame, lookup_keys: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``lookup_keys``.

    If the first key column has few distinct lookup values, they are also pushed down to the scan as a filter. In
    files sorted by the key, the scan then reads only the pages that can contain them.
    """
    pushdown_values = (
        lookup_keys.select(key_columns[0]).distinct().take(_MAX_PUSHDOWN_KEYS + 1)
    )
    if len(pushdown_values) <= _MAX_PUSHDOWN_KEYS:
        df = df.filter(
            col(key_columns[0]).isin([value for (value,) in pushdown_values])
        )
    return df.join(lookup_keys.select(*key_columns), list(key_columns), "left_semi")
