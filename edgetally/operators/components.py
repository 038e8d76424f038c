"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and even a long chain converges in a logarithmic number of iterations in practice. Between iterations, each
task also contracts its partition's subgraph, which eliminates most iterations.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from edgetally.operators.skew import skew_join_aggregate
from edgetally.sources.scratch import ScratchFolder, materialize


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Label each ``item`` with its ``component`` (the smallest connected item), given ``item``-``other`` edges.

    Edges are repartitioned evenly, so each task holds about ``edges_per_task`` regardless of component size.
    """
    endpoints = (
        greatest("item", "other").alias("child"),
        least("item", "other").alias("parent"),
    )
    edges = input_edges.filter(col("item") != col("other")).select(*endpoints)
    with ExitStack() as previous_scratch:
        while True:
            scratch = ScratchFolder(input_edges.sparkSession)
            edges = scratch.materialize(edges.distinct())
            previous_scratch.close()
            previous_scratch.enter_context(scratch)
            edges = scratch.materialize(
                _contract_within_partitions(
                    edges.repartition(edges.count() // edges_per_task + 1)
                )
            )
            if _is_star_forest(edges):
                output_columns = (
                    explode(array("child", "parent")).alias("item"),
                    col("parent").alias("component"),
                )
                return materialize(edges.select(*output_columns).distinct())
            edges = _small_star(_large_star(edges))


def compute_spanning_stars(
    left: pa.Array, right: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Reduce in-memory edges to a spanning forest that links each non-root node to its component's smallest node."""
    nodes = pa.concat_arrays([left, right]).unique().sort()
    endpoints = np.array([pc.index_in(left, nodes), pc.index_in(right, nodes)])
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    (children,) = np.nonzero(roots != np.arange(len(nodes)))
    return nodes.take(children), nodes.take(roots[children])


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("child", "parent")
    joined = skew_join_aggregate(edges, grandparents, "parent", "left")
    return joined.select(
        "child", coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    new_child = when(col("parent") == col("least"), col("child")).otherwise(
        col("parent")
    )
    joined = skew_join_aggregate(edges, _get_min_parents(edges), "child")
    return joined.select(new_child.alias("child"), col("least").alias("parent"))


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Attach every node directly to the smallest node in its partition-local component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            combined = pa.concat_batches(batch_list)
            yield pa.record_batch(
                list(compute_spanning_stars(*combined.columns)), schema=combined.schema
            )

    return edges.mapInArrow(contract_partition, edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no child node appears in more than one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return degrees.filter((col("is_child") == 1) & (col("edges") > 1)).isEmpty()
