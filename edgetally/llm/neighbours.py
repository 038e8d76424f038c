"""Approximate nearest neighbour search over learned partitions.

A router is trained on a bounded sample (see ``routing``), and each row is assigned to its most probable partition. A
query probes its most probable partitions, and their rows are reranked by exact distance. The number of probes is tuned
by measuring recall against brute-force search, since it depends entirely on how clustered the vectors are.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    asc,
    broadcast,
    col,
    desc,
    exists,
    explode,
    lit,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from edgetally.llm.routing import Router, train_router
from edgetally.llm.vectors import (
    Tiling,
    as_matrix,
    top_k_per_query,
    filter_finite_vectors,
    deduplicate_by_id,
    iter_query_slices,
)
from edgetally.sources.scratch import ScratchFolder, materialize

_SAMPLE_ROWS_PER_PARTITION = 32
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Index:
    router: Router
    rows: DataFrame
    """``id``, ``vector`` and ``cell``: the partition id, or the negated dimension if it differs from the router's."""


def build_index(
    rows: DataFrame,
    partitions: int | None = None,
    sample_rows: int = 16_384,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Index:
    """Build an index over all rows, training the router on at most ``sample_rows`` rows sampled by id hash.

    ``partitions`` defaults to half the square root of the row count, capped by what the sample size supports.
    Rows are dropped if the id is null or the vector is null, zero or has a null or non-finite component. For
    duplicate ids, the vector that sorts first is kept. The router handles the most common dimension; other vectors
    are searched by brute force among those of the same dimension. Other columns are ignored.
    """
    with ScratchFolder(rows.sparkSession) as scratch:
        vectors = scratch.materialize(
            _filter_valid_vectors(rows, id_column, vector_column)
        )
        dim_counts = vectors.groupBy(size("vector").alias("length")).count()
        dim, row_count = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
        sample = _sample_by_hash(
            vectors.filter(size("vector") == dim), row_count, sample_rows, seed
        ).toArrow()
        partitions = partitions or max(
            1,
            min(math.isqrt(row_count) // 2, len(sample) // _SAMPLE_ROWS_PER_PARTITION),
        )
        router = train_router(
            as_matrix(sample["vector"]) if len(sample) else np.zeros((1, dim)),
            partitions,
            seed,
        )
        return Index(
            router,
            materialize(vectors.withColumn("cell", _route_to_cells(router, 1)[0])),
        )


def nearest_neighbours(
    queries: DataFrame,
    index: Index,
    k: int = 10,
    target_recall: float = 0.95,
    trial_queries: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` approximate nearest neighbours.

    The score is the exact Euclidean distance in double precision, with ties broken by the smaller id. The row with the
    query's own id is excluded. A query gets fewer than ``k`` results only if no more exist. Invalid and duplicate
    queries are handled as in ``build_index``.

    A sample of at most ``trial_queries`` is also searched by brute force to find the fewest probes that reach
    ``target_recall``. Each row reports the number used as ``probes`` and the measured recall as ``trial_recall``.
    """
    if k < 1 or trial_queries < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "k and trial_queries must be positive, and target_recall above 0 and at most 1"
        )
    with ScratchFolder(queries.sparkSession) as scratch:
        valid_queries = scratch.materialize(
            _filter_valid_vectors(queries, id_column, vector_column)
        )
        sample = scratch.materialize(
            _sample_by_hash(
                valid_queries, valid_queries.count(), trial_queries, seed=-1
            )
        )
        recalls = _recall_by_probes(sample, index, k, block_rows)
        probes = max(
            int(np.searchsorted(recalls, target_recall)) + 1,
            _min_probes_for_k(index, k),
        )
        routed = scratch.materialize(
            valid_queries.withColumn("cells", _route_to_cells(index.router, probes))
        )
        matches = _rerank(
            routed.select("id", "vector", explode("cells").alias("cell")),
            index.rows,
            k,
            block_rows,
        )
        metrics = {
            "probes": lit(probes),
            "trial_recall": lit(float(recalls[probes - 1])),
        }
        return materialize(matches).withColumns(metrics)


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return deduplicate_by_id(
        filter_finite_vectors(rows, id_column, vector_column).filter(
            exists("vector", lambda x: x != 0)
        )
    )


def _sample_by_hash(
    vectors: DataFrame, row_count: int, sample_size: int, seed: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest id hashes, prefiltering to keep the sort small."""
    uniform = shiftrightunsigned(xxhash64(lit(seed), "id"), 11) / float(2**53)
    return (
        vectors.filter(uniform * row_count < 2 * sample_size + 64)
        .orderBy(uniform, "id")
        .limit(sample_size)
    )


def _route_to_cells(router: Router, num_cells: int) -> Column:
    """Return the top ``num_cells`` cells for ``vector``, most probable first."""

    @arrow_udf("array<int>")
    def route(vectors: pa.Array) -> pa.Array:
        is_routable = pc.list_value_length(vectors).to_numpy() == router.dimensions
        cells = (
            router.route(as_matrix(vectors.filter(is_routable)), num_cells).ravel()
            if is_routable.any()
            else []
        )
        offsets = np.concatenate([[0], np.cumsum(is_routable) * num_cells])
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(cells, pa.int32())
        )

    dim = size("vector")
    return when(dim == router.dimensions, route("vector")).otherwise(array(-dim))


def _recall_by_probes(
    sample: DataFrame, index: Index, k: int, block_rows: int
) -> np.ndarray:
    """Return the recall on the sampled queries for each number of probes, starting at 1."""
    dim = size("vector")
    exact = _rerank(
        sample.withColumn("cell", dim),
        index.rows.withColumn("cell", dim),
        k,
        block_rows,
    )
    routes = sample.select(
        col("id").alias("query_id"),
        _route_to_cells(index.router, index.router.partitions).alias("cells"),
    )
    # Both broadcast sides are bounded by the number of trial queries.
    joined = index.rows.join(broadcast(exact), col("id") == col("vec_id")).join(
        broadcast(routes), "query_id"
    )
    hits = np.zeros(index.router.partitions)
    for probe, count in (
        joined.groupBy(array_position("cells", col("cell"))).count().collect()
    ):
        hits[probe - 1] = count
    return np.cumsum(hits) / hits.sum() if hits.any() else np.ones_like(hits)


def _min_probes_for_k(index: Index, k: int) -> int:
    """Return the probe count at which even the smallest partitions hold ``k`` rows, excluding a self-match."""
    sizes = np.zeros(index.router.partitions)
    for cell, count in (
        index.rows.filter(col("cell") >= 0).groupBy("cell").count().collect()
    ):
        sizes[cell] = count
    return min(int(np.searchsorted(np.cumsum(np.sort(sizes)), k + 1)) + 1, len(sizes))


def _rerank(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int
) -> DataFrame:
    matches = Tiling(queries, candidates, block_rows).apply(
        queries, partial(_nearest_in_tile, k), _MATCH_SCHEMA
    )
    return top_k_per_query(matches, k, asc("score"))


def _nearest_in_tile(
    k: int, queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple]:
    """Yield each query's ``k`` nearest candidates in a tile.

    A matrix product prunes most candidates, allowing for rounding error. Exact distances are computed for the rest.
    """
    query_vecs = as_matrix(queries["vector"])
    vectors = as_matrix(candidates["vector"])
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    # Among duplicate vectors, only the first k can be selected, plus one in case a self-match is excluded.
    eligible = (
        _occurrence_index(
            np.unique(
                vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
            )[1]
        )
        <= k
    )
    vectors = vectors[eligible]
    candidate_ids = candidate_ids[eligible]
    squared_norms = (vectors**2).sum(axis=1)
    kth = min(k, len(vectors) - 1)
    rtol = 4 * (vectors.shape[1] + 2) * np.finfo(np.float64).eps
    for rows in iter_query_slices(len(query_vecs), len(vectors)):
        squared_norm_sums = (query_vecs[rows] ** 2).sum(axis=1)[:, None] + squared_norms
        estimate = squared_norm_sums - 2 * query_vecs[rows] @ vectors.T
        max_error = rtol * squared_norm_sums
        limit = np.partition(estimate + max_error, kth, axis=1)[:, [kth]]
        query_idx, vector_idx = np.nonzero(
            ~(estimate - max_error > limit) & (query_ids[rows, None] != candidate_ids)
        )
        distance = np.zeros(len(query_idx))
        for query_coords, vector_coords in zip(query_vecs[rows].T, vectors.T):
            distance += (query_coords[query_idx] - vector_coords[vector_idx]) ** 2
        distance = np.sqrt(distance)
        order = np.lexsort((vector_idx, distance, query_idx))
        top_k = order[_occurrence_index(query_idx[order]) < k]
        yield query_ids[rows][query_idx[top_k]], candidate_ids[
            vector_idx[top_k]
        ], distance[top_k]


def _occurrence_index(labels: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of earlier elements with the same label."""
    order = np.argsort(labels, kind="stable")
    ranks = np.empty(len(labels), np.int64)
    ranks[order] = np.arange(len(labels)) - np.searchsorted(
        labels[order], labels[order]
    )
    return ranks
