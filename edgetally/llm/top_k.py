"""Exact top-k inner products by distributed histogram selection.

Every query is scored against every candidate, tile by tile, without storing or sorting the scores. Each tile returns
only a histogram of the scores in each query's current range. The merged histograms identify the bin that contains the
k-th score, which becomes the next pass's range. Once a bin is a single value, a final pass filters on that threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    shiftleft,
    size,
    transform,
)

from edgetally.llm.vectors import (
    Tiling,
    as_matrix,
    top_k_per_query,
    filter_finite_vectors,
    deduplicate_by_id,
    iter_query_slices,
)
from edgetally.sources.scratch import ScratchFolder, materialize

_BITS_PER_PASS = 8
_MAX_SQUARED_NORM = 2.0**60
_MAX_EXACT_DOUBLE_INT = 2**53
_SELF_MATCH_SCORE = -(2**62)
_HISTOGRAM_SCHEMA = pa.schema(
    {"id": pa.int64(), "bin": pa.int64(), "count": pa.int64()}
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    scale: float = 64.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top-scoring candidates per query.

    Each component x is quantized to ``floor(scale * x)``, so scores are exact regardless of summation order. Ties go
    to the smaller id, and the candidate with the same id as the query is excluded.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if its quantized norm is
    2^30 or more, which could overflow the scores. Only vectors of equal length are compared. For duplicate ids, the
    vector that sorts first is kept. A query without candidates produces no rows. Other columns are ignored.
    ``block_rows`` sets the number of rows on each side of a tile and does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    with ScratchFolder(queries.sparkSession) as scratch:
        query_vectors = scratch.materialize(
            _quantize_vectors(queries, scale, id_column, vector_column)
        )
        candidate_vectors = scratch.materialize(
            _quantize_vectors(candidates, scale, id_column, vector_column)
        )
        tiling = Tiling(query_vectors, candidate_vectors, block_rows)
        # No inner product exceeds the largest squared norm. The factor allows for floating-point error in that norm.
        bound = int(
            (
                query_vectors.union(candidate_vectors)
                .agg(F.max(_squared_norm()))
                .first()[0]
                or 0
            )
            * (1 + 1e-9)
        )
        bits = bound.bit_length() + 1

        # Invariant: a query's k-th score is the ``needed``-th highest score in the range [low, low + 2^bits).
        state = query_vectors.withColumns(
            {"low": lit(-(2 ** (bits - 1))).cast("long"), "needed": lit(k).cast("long")}
        )
        while bits:
            shift = max(bits - _BITS_PER_PASS, 0)
            counts = tiling.apply(
                state,
                partial(_compute_histograms, bound, shift, 2 ** (bits - shift)),
                _HISTOGRAM_SCHEMA,
            )
            state, bits = (
                scratch.materialize(_narrow_score_range(state, counts, shift)),
                shift,
            )
        matches = tiling.apply(
            state, partial(_select_top_matches, bound), _MATCH_SCHEMA
        )
        return materialize(top_k_per_query(matches, k, desc("score")))


def _quantize_vectors(
    df: DataFrame, scale: float, id_column: str, vector_column: str
) -> DataFrame:
    vectors = filter_finite_vectors(df, id_column, vector_column)
    quantized = vectors.withColumn(
        "vector", transform("vector", lambda x: floor(x * float(scale)))
    )
    return deduplicate_by_id(
        quantized.filter(_squared_norm() < _MAX_SQUARED_NORM)
    ).withColumn("cell", size("vector"))


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _narrow_score_range(state: DataFrame, counts: DataFrame, shift: int) -> DataFrame:
    """Narrow each query's range to the bin containing its k-th score, or its lowest score if it has fewer than k."""
    window = Window.partitionBy("id").orderBy(desc("bin"))
    totals = counts.groupBy("id", "bin").agg(F.sum("count").alias("count"))
    totals = totals.withColumn("above", F.sum("count").over(window) - col("count"))
    top_bins = totals.join(state.select("id", "needed"), "id").filter(
        col("above") < col("needed")
    )
    cutoff_bins = top_bins.groupBy("id").agg(
        F.min("bin").alias("bin"), F.max("above").alias("above")
    )
    updates = {
        "low": col("low") + shiftleft("bin", shift),
        "needed": col("needed") - col("above"),
    }
    return state.join(cutoff_bins, "id").withColumns(updates).select(*state.columns)


def _iter_score_batches(
    bound: int, queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query batch's score matrix, with its ``id``, ``low`` and ``needed`` as column vectors."""
    # Matrix multiplication is much faster on doubles than on integers, so use doubles whenever they are exact.
    dtype = np.float64 if bound < _MAX_EXACT_DOUBLE_INT else np.int64
    query_matrix = as_matrix(queries["vector"]).astype(dtype)
    candidate_matrix = as_matrix(candidates["vector"]).astype(dtype)
    query_id, low, needed = (
        queries[name].to_numpy()[:, None] for name in ("id", "low", "needed")
    )
    candidate_id = candidates["id"].to_numpy()
    for batch in iter_query_slices(len(query_matrix), len(candidate_matrix)):
        scores = (query_matrix[batch] @ candidate_matrix.T).astype(np.int64)
        scores[query_id[batch] == candidate_id] = _SELF_MATCH_SCORE
        yield scores, query_id[batch], low[batch], needed[batch]


def _compute_histograms(
    bound: int, shift: int, bins: int, queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple]:
    """Yield a tile's counts for the top bins that cover ``needed`` scores. The k-th score cannot be in a lower bin."""
    for scores, query_id, low, needed in _iter_score_batches(
        bound, queries, candidates
    ):
        flat_bins = (
            np.clip((scores - low) >> shift, -1, bins)
            + (np.arange(len(scores)) * (bins + 2) + 1)[:, None]
        )
        counts = np.bincount(
            flat_bins.ravel(), minlength=len(scores) * (bins + 2)
        ).reshape(len(scores), -1)[:, 1:-1]
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bin_idx = np.nonzero((counts > 0) & (counts_above < needed))
        yield query_id[query_idx, 0], bin_idx, counts[query_idx, bin_idx]


def _select_top_matches(
    bound: int, queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple]:
    """Yield the matches above the k-th score, plus up to ``needed`` ties in candidate id order."""
    candidate_id = candidates["id"].to_numpy()
    for scores, query_id, threshold, needed in _iter_score_batches(
        bound, queries, candidates
    ):
        tied = scores == threshold
        query_idx, candidate_idx = np.nonzero(
            (scores > threshold)
            | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= needed))
        )
        yield query_id[query_idx, 0], candidate_id[candidate_idx], scores[
            query_idx, candidate_idx
        ]
