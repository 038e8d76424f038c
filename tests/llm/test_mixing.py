import math
import statistics
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, create_map, lit

from edgetally.llm import mixing, queries
from edgetally.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    tempered_weights,
)
from tests.comparing import get_sample_folder
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    get_executed_plan,
    table,
    with_colliding_columns,
)

SOURCE_SIZES = {"web": (6000, 10), "books": (1000, 30), None: (1000, 10)}
SOURCES = [source for source, (count, _) in SOURCE_SIZES.items() for _ in range(count)]
CORPUS = [
    (doc_id, "x" * SOURCE_SIZES[source][1], "en", source)
    for doc_id, source in enumerate(SOURCES)
]


def quantile(probability: float, mean: float) -> int:
    count, cdf = -1, 0.0
    while cdf <= probability:
        count += 1
        cdf += (
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            if mean
            else 1
        )
    return count


def test_poisson_quantile_matches_direct_summation():
    cases = [
        (u, mean)
        for u in (1e-9, 0.01, 0.3, 0.5, 0.9, 0.999999)
        for mean in (0.0, 1e-6, 0.4, 1.0, 37.5, 20_000.0)
    ]
    cases_df = table(pa.schema({"u": pa.float64(), "mean": pa.float64()}), cases)
    counts = cases_df.select(
        poisson_quantile(col("u"), col("mean")).alias("n")
    ).collect()
    assert [row.n for row in counts] == [quantile(*case) for case in cases]


def test_poisson_sampling_matches_source_weights():
    rows = mix_sources(
        make_documents_df(CORPUS),
        fixed_weights({"web": 1, "books": 6, None: 3}),
        epochs=2,
    ).collect()
    assert {row.source: row.repetition_rate for row in rows} == pytest.approx(
        {"web": 1 / 3, "books": 4, None: 6}
    )
    sizes = {
        source: sum(len(row.text) for row in rows if row.source == source)
        for source in SOURCE_SIZES
    }
    assert sizes == pytest.approx(
        {"web": 20_000, "books": 120_000, None: 60_000}, rel=0.07
    )
    copy_counts = Counter(row.doc_id for row in rows)
    assert statistics.variance(
        copy_counts[doc_id] for doc_id in range(6000, 7000)
    ) == pytest.approx(4, rel=0.2)
    expected_keys = [
        (doc_id, copy_index)
        for doc_id in sorted(copy_counts)
        for copy_index in range(copy_counts[doc_id])
    ]
    assert sorted((row.doc_id, row["copy"]) for row in rows) == expected_keys


def test_shuffle_order_is_global_and_depends_only_on_seed(monkeypatch):
    def collect_order(docs_df, seed=0) -> list[tuple]:
        mixed_df = mix_sources(docs_df, tempered_weights(0.5), seed=seed)
        return [(row.shuffle_key, row.doc_id) for row in mixed_df.collect()]

    baseline = collect_order(make_documents_df(CORPUS))
    assert baseline == sorted(baseline) and baseline != collect_order(
        make_documents_df(CORPUS), seed=1
    )
    assert (
        abs(
            statistics.correlation(
                range(len(baseline)), [doc_id for _, doc_id in baseline]
            )
        )
        < 0.05
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert baseline == collect_order(make_documents_df(CORPUS[::-1]).repartition(3))


def test_matches_source_weights_with_duplicate_rows_and_small_sources():
    rows = (
        [(1, "x", None, "echo")] * 3000
        + [(2, "x", None, "rare")]
        + [(3, "x", None, "banned")] * 999
    )
    mixed_rows = mix_sources(
        make_documents_df(rows), fixed_weights({"banned": 0}, others=1)
    ).collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"echo": 2000, "rare": 2000}, rel=0.08
    )
    assert len({(row.doc_id, row["copy"]) for row in mixed_rows}) == len(mixed_rows)


def test_handles_nulls_long_texts_and_colliding_columns():
    rows = [
        (None, None, None, "a", -5),
        (1, "", None, "a"),
        (2, "y" * 10**6, None, "a", 7),
        (3, "text", None, "b", 0),
    ]
    docs_df = with_colliding_columns(make_documents_df(rows), "copy").withColumn(
        "tags", create_map(lit("k"), lit(1))
    )
    mixed_rows = mix_sources(
        docs_df, tempered_weights(0), epochs=12, size_column="n_chars"
    ).collect()
    assert_colliding_columns_preserved(mixed_rows)
    assert {(row.doc_id, row.repetition_rate) for row in mixed_rows} == {
        (None, 12),
        (1, 12),
        (2, 12),
    }


def test_handles_empty_input_and_unmatched_or_negative_weights():
    assert mix_sources(make_documents_df([]), tempered_weights(1)).collect() == []
    assert (
        mix_sources(
            make_documents_df(CORPUS[:9]), fixed_weights({"absent": 1})
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        fixed_weights({"web": -1})


def test_mixes_sample_documents_without_python_udfs(spark):
    mixed_df = queries.mixed_sources(spark, get_sample_folder("sf0.01"))
    assert len(mixed_df.collect()) == pytest.approx(1000, rel=0.1)
    assert not any(
        keyword in get_executed_plan(mixed_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
