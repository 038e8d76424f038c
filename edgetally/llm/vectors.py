"""Utilities for blockwise comparison of query and candidate vectors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from edgetally.llm.documents import field, prefix_columns
from edgetally.session import fixed_task_count

_TILE_KEY = ["cell", "query_block", "candidate_block"]
_SCORES_PER_BATCH = 2**20


def filter_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector`` (as doubles), dropping rows with a null in either or a null or non-finite component."""
    vectors = prefix_columns(df).select(
        field(id_column).cast("long").alias("id"),
        field(vector_column).cast("array<double>").alias("vector"),
    )
    # In Spark, NaN is greater than infinity.
    return vectors.where(
        col("id").isNotNull() & forall("vector", lambda x: F.abs(x) < float("inf"))
    )


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the vector that sorts first for each id."""
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a 2D NumPy array. Requires at least one vector, and all must have the same length."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(combined), len(combined[0]))


def iter_query_slices(num_queries: int, num_candidates: int) -> Iterator[slice]:
    """Yield query slices small enough that their scores against all candidates fit in the CPU cache."""
    batch_size = max(1, _SCORES_PER_BATCH // num_candidates)
    return (
        slice(start, start + batch_size) for start in range(0, num_queries, batch_size)
    )


class Tiling:
    """Pairs every query with every candidate in the same ``cell`` exactly once, in tiles of bounded size.

    Each side of a cell, however large, is hash-partitioned by ``id`` into blocks. A tile is one query block and one
    candidate block. Only the cell sizes are collected and broadcast, so the number of cells must be bounded.
    """

    def __init__(self, queries: DataFrame, candidates: DataFrame, block_rows: int):
        tagged_cells = queries.select("cell", lit(True).alias("is_query")).union(
            candidates.select("cell", lit(False))
        )
        block_counts = tagged_cells.groupBy("cell").agg(
            ceil(count_if("is_query") / block_rows).alias("query_blocks"),
            ceil(count_if(~col("is_query")) / block_rows).alias("candidate_blocks"),
        )
        block_counts = block_counts.where(
            least("query_blocks", "candidate_blocks") > 0
        ).toArrow()
        self._blocks = broadcast(queries.sparkSession.createDataFrame(block_counts))
        self._candidates = candidates
        num_tiles = int(
            np.dot(
                block_counts["query_blocks"].to_numpy(),
                block_counts["candidate_blocks"].to_numpy(),
            )
        )
        self._tasks = max(1, min(num_tiles, fixed_task_count(queries.sparkSession)))

    def apply(
        self,
        queries: DataFrame,
        search_fn: Callable[[pa.Table, pa.Table], Iterator[tuple]],
        schema: pa.Schema,
    ) -> DataFrame:
        """Run ``search_fn`` on each tile's queries and id-sorted candidates. It must yield tuples of columns."""

        def process_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            results = (
                search_fn(tile_queries, tile_candidates.sort_by("id"))
                if tile_queries.num_rows and tile_candidates.num_rows
                else ()
            )
            return pa.Table.from_batches(
                [pa.record_batch(list(columns), schema=schema) for columns in results],
                schema,
            )

        left = self._deal(queries, "query", "candidate")
        right = self._deal(self._candidates, "candidate", "query")
        return (
            left.groupBy(*_TILE_KEY)
            .cogroup(right.groupBy(*_TILE_KEY))
            .applyInArrow(process_tile, from_arrow_schema(schema))
        )

    def _deal(self, df: DataFrame, side: str, other_side: str) -> DataFrame:
        replicated = (
            df.join(self._blocks, "cell")
            .withColumn(f"{side}_block", pmod(xxhash64("id"), f"{side}_blocks"))
            .withColumn(
                f"{other_side}_block",
                explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
            )
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        aliased = replicated.select(
            *(
                col(name).alias(name)
                for name in dict.fromkeys([*_TILE_KEY, *df.columns])
            )
        )
        return aliased.repartition(self._tasks, *_TILE_KEY)


def top_k_per_query(matches: DataFrame, k: int, order: Column) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Ties go to the smaller id.
    """
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
