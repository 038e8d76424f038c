import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from edgetally.llm import queries
from edgetally.llm.neighbours import build_index, nearest_neighbours
from edgetally.llm.routing import partition_graph, build_neighbour_graph
from edgetally.llm.top_k import top_inner_products
from tests.comparing import assert_tables_equal, get_sample_folder
from tests.llm.corpora import make_embeddings_df, with_colliding_columns

INVALID_EMBEDDINGS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def generate_clustered_vectors(num_vectors: int, num_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(num_vectors)
    return 4 * rng.standard_normal((num_clusters, 12))[
        np.arange(num_vectors) % num_clusters
    ] + rng.standard_normal((num_vectors, 12))


def brute_force_knn(
    query_ids: list, vectors: dict, k: int, metric, sign: int
) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        candidate_ids = [
            vec_id
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(vectors[query_id])
        ]
        top_k = sorted(
            (sign * metric(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )[:k]
        rows += [
            (query_id, rank, vec_id, sign * score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def inner_product(one: list, other: list) -> int:
    return sum(math.floor(64 * x) * math.floor(64 * y) for x, y in zip(one, other))


def matches(result_df) -> list[tuple]:
    return sorted(row[:4] for row in result_df.collect())


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(("size", "block_rows"), [(0.02, 40), (1, 8192), (2e6, 100)])
def test_top_k_matches_brute_force_with_ties_and_large_scores(size, block_rows):
    vectors = dict(
        enumerate(np.random.default_rng(1).uniform(-size, size, (150, 4)).tolist())
    )
    vectors |= {vec_id: vectors[0] for vec_id in range(150, 230)}
    embeddings_df = make_embeddings_df(vectors.items())
    result_df = top_inner_products(
        embeddings_df.filter("vec_id % 4 = 0"),
        embeddings_df,
        k=7,
        block_rows=block_rows,
    )
    assert matches(result_df) == brute_force_knn(
        range(0, 230, 4), vectors, 7, inner_product, -1
    )


def test_top_k_handles_edge_case_rows():
    vectors = {
        1: [0.5, -0.01],
        2: [0.0, 0.0],
        3: [-0.2, 0.3],
        4: [0.1],
        5: [],
        6: [],
        7: [0.1] * 3,
        8: [-0.1] * 3,
    }
    edge_cases = [
        *vectors.items(),
        *INVALID_EMBEDDINGS,
        (1, vectors[1]),
        (3, [0.4, 0.4]),
        (9, [1e30, 1.0]),
    ]
    embeddings_df = with_colliding_columns(
        make_embeddings_df(edge_cases), "score", "low"
    )
    assert matches(top_inner_products(embeddings_df, embeddings_df)) == brute_force_knn(
        vectors, vectors, 20, inner_product, -1
    )


def test_top_k_handles_empty_input():
    assert (
        matches(top_inner_products(make_embeddings_df([]), make_embeddings_df([])))
        == []
    )


def test_top_k_matches_reference_sql_on_sample_vectors(spark):
    folder = get_sample_folder("sf0.01")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'")
    expected = pa.table(connection.sql(queries.TOP_INNER_PRODUCTS_SQL))
    assert_tables_equal(queries.exact_top_matches(spark, folder).toArrow(), expected)


@pytest.mark.parametrize("count", [2, 7, 16])
def test_graph_partitions_are_balanced_with_low_edge_cut(count):
    points = generate_clustered_vectors(1600, 16)
    graph = build_neighbour_graph(points, 10)
    partition_ids = partition_graph(points, graph, count, np.random.default_rng(0))
    assert (
        len(np.bincount(partition_ids)) == count
        and np.ptp(np.bincount(partition_ids)) <= 1
    )
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1


def test_clustered_vectors_need_few_probes_including_held_out_queries():
    vectors = dict(enumerate(generate_clustered_vectors(3000, 23).tolist()))
    vectors |= {vec_id: vectors[0] for vec_id in range(3000, 4500)}
    embeddings_df = make_embeddings_df(vectors.items())
    index = build_index(embeddings_df, sample_rows=1500)
    assert index.rows.count() == len(vectors)
    result_df = nearest_neighbours(
        embeddings_df.filter("vec_id % 15 = 0"), index, trial_queries=60, block_rows=200
    )
    actual = matches(result_df)
    assert (
        recall(actual, brute_force_knn(range(0, 4500, 15), vectors, 10, math.dist, 1))
        >= 0.9
    )
    assert result_df.first().probes <= index.router.partitions / 4
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 4500, 15) for rank in range(1, 11)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(vectors[row[0]], vectors[row[2]]) for row in actual]
    )
    assert [row[2:] for row in actual if row[0] == 3000] == [
        (vec_id, 0.0) for vec_id in [0, *range(3001, 3010)]
    ]


def test_nearest_neighbours_handles_edge_case_rows():
    vectors = {
        1: [3.0, 4.0],
        2: [0.0, 4.0],
        3: [6.0, 4.0],
        4: [3.0, 1e30],
        5: [1.0],
        6: [2.0] * 4,
        7: [1.0] * 4,
    }
    edge_cases = [
        *vectors.items(),
        *INVALID_EMBEDDINGS,
        (1, vectors[1]),
        (2, [9.0, 9.0]),
        (8, [0.0, -0.0]),
        (9, []),
    ]
    embeddings_df = with_colliding_columns(
        make_embeddings_df(edge_cases), "score", "probes"
    )
    result_df = nearest_neighbours(
        embeddings_df, build_index(embeddings_df, partitions=3)
    )
    assert matches(result_df) == brute_force_knn(vectors, vectors, 10, math.dist, 1)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(rows):
    assert (
        matches(
            nearest_neighbours(
                make_embeddings_df(rows), build_index(make_embeddings_df(rows))
            )
        )
        == []
    )


def test_recall_on_sample_vectors(spark):
    folder = get_sample_folder("sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
    }
    expected = brute_force_knn(
        [vec_id for vec_id in vectors if vec_id % 100 == 0], vectors, 10, math.dist, 1
    )
    assert (
        recall(matches(queries.approximate_neighbours(spark, folder)), expected) >= 0.95
    )
