import hashlib
import pickle
import random
import string
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from edgetally.llm import bpe, bpe_merges, queries
from edgetally.llm.packing import (
    as_matrix,
    best_fit_decreasing,
    pack_documents,
    write_packed,
)
from edgetally.llm.vocabulary import SPLIT_PATTERN, Vocabulary, read_vocabulary
from edgetally.llm.words import (
    WordSplitter,
    build_character_classes,
    unpack_binary_array,
)
from edgetally.session import default_settings
from tests.comparing import get_sample_folder
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_colliding_columns,
)

# Synthetic fragments covering every branch of the split pattern and a wide range of whitespace characters.
TEXT_FRAGMENTS = [
    *"aZ9²é漢😀.'⟨⟩\0\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b\u0301\t\n\r  ",
    "  ",
    "'ll",
    "'s",
    "the",
]
RNG = random.Random(7)
EDGE_CASE_TEXTS = [
    *[None, "", " ", "<|endoftext|><|next|>", "It's 2024, isn't it?  \n\n"],
    *["a" * 100_001, " " * 5000 + "x", "ab" * 40, "=" * 777, "s" * 255, "s" * 256],
    *[
        "".join(RNG.choices(letters, k=100_000))
        for letters in (string.ascii_lowercase, "漢字試験文章の")
    ],
    *[
        "".join(RNG.choices("etaoinshr", k=3000)),
        generate_text("long", 20_000),
        generate_text(1, 50, "east"),
        generate_text(1, 50, "east"),
    ],
    *("".join(RNG.choices(TEXT_FRAGMENTS, k=30)) for _ in range(300)),
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return read_vocabulary()


@pytest.fixture(scope="module")
def plain_encode(vocabulary):
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def splitter() -> WordSplitter:
    """Build a splitter from ``regex`` character classes, which may use a different Unicode version than tiktoken."""
    char_classes = np.zeros(sys.maxunicode + 1, np.uint8)
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    for match in regex.finditer(r"(\p{L}+)|(\p{N}+)|(\p{White_Space}+)", characters):
        char_classes[match.start() : match.end()] = match.lastindex
    return WordSplitter(char_classes)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*TEXT_FRAGMENTS, "'re", "'d", "r"])
            | st.characters(codec="utf-8")
        ).map("".join)
    )
)
def test_splitter_matches_split_pattern(splitter, texts):
    batch = pa.array(["passed over", *texts], pa.binary())[1:]
    expected = [
        [word.encode() for word in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]
    assert splitter.split(batch).to_pylist() == expected


def test_splitter_matches_tiktoken_for_every_non_ascii_character():
    # This synthetic vocabulary merges each of three markers with any following non-ASCII byte, so tokens reveal word boundaries.
    pairs = [bytes([marker, byte]) for marker in b"a1." for byte in range(128, 256)]
    ranks = Vocabulary((*(bytes([byte]) for byte in range(256)), *pairs)).ranks
    characters = [
        chr(code_point)
        for code_point in range(128, sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"a{character}1{character}.{character}" for character in characters)
    encoding = tiktoken.Encoding(
        "marks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    ids = encoding.encode_to_numpy(text)
    word_offsets, data = unpack_binary_array(
        WordSplitter(build_character_classes())
        .split(pa.array([text], pa.binary()))
        .values
    )
    is_merged = ~np.isin(np.flatnonzero(data < 128) + 1, word_offsets)
    assert np.array_equal(is_merged, ids[(ids < 128) | (ids >= 256)] >= 256)


@given(st.lists(st.binary(max_size=9)))
@settings(deadline=None, database=None)
def test_splitter_preserves_invalid_utf8_bytes(splitter, texts):
    assert [
        b"".join(words)
        for words in splitter.split(pa.array(texts, pa.binary())).to_pylist()
    ] == texts


@pytest.mark.parametrize("max_shared_words", [2**20, 50, 0])
def test_encoding_matches_tiktoken_and_round_trips(
    vocabulary, plain_encode, max_shared_words
):
    docs_df = with_colliding_columns(
        make_documents_df(
            [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
        ),
        "token_ids",
    )
    encoded_df = bpe.encode(docs_df, vocabulary, max_shared_words=max_shared_words)
    rows = encoded_df.withColumn(
        "decoded", bpe.decode(col("token_ids"), vocabulary)
    ).collect()
    assert_colliding_columns_preserved(rows)
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert [row.text for row in rows if row.token_ids != plain_encode(row.text)] == []
    assert all(
        row.token_bytes == np.array(row.token_ids, "<u4").tobytes() for row in rows
    )
    assert all(row.decoded == (row.text or "").encode() for row in rows)


def test_encodes_long_random_words_by_splicing_windows(
    vocabulary, plain_encode, monkeypatch
):
    monkeypatch.setattr(bpe_merges, "_merge_by_rank", lambda ids, tables: ids)
    rng = random.Random(3)
    words = [
        "".join(rng.choices("etaoinsrl", k=size))
        for size in (256, 257, 446, 447, 448, 639, 640, 100_000)
    ]
    rows = bpe.encode(make_documents_df(enumerate(words)), vocabulary).collect()
    assert [
        len(row.text) for row in rows if row.token_ids == plain_encode(row.text)
    ] == list(map(len, words))


def test_encodes_long_words_with_misaligned_windows(vocabulary, plain_encode):
    words = [
        prefix + pattern * 400
        for prefix in ("", "t", "the", "stone")
        for pattern in ("a", "ha", "ion", "tests")
    ]
    rows = bpe.encode(
        make_documents_df(enumerate([*words, " " + "-" * 999])), vocabulary
    ).collect()
    assert [row.text for row in rows if row.token_ids != plain_encode(row.text)] == []


def test_decoding_handles_single_bytes_and_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    ids_df = spark.createDataFrame(
        pa.table({"ids": [[lead_byte_id], [-1, None, 10**6], [], None]})
    )
    decoded = ids_df.select(bpe.decode(col("ids"), vocabulary).alias("data")).collect()
    assert [row.data for row in decoded] == [b"\xc3", b"", b"", None]


def test_encoding_handles_empty_input(vocabulary):
    assert bpe.encode(make_documents_df([]), vocabulary).collect() == []


def test_encodes_sample_documents_without_shuffle(spark, plain_encode):
    folder = get_sample_folder("sf0.001")
    expected = []
    for row in pq.read_table(f"{folder}/documents.parquet").to_pylist():
        ids = np.array(plain_encode(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = queries.bpe_round_trip(spark, folder)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert len(get_executed_plan(result_df)) < 100_000
    with default_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        full_plan = get_executed_plan(result_df)
    # The rank map must be constant-folded into the plan to avoid parsing it for every row.
    assert len(full_plan) > 1_000_000 and not any(
        keyword in full_plan for keyword in ("hashpartitioning", "from_json(")
    )
    assert full_plan.partition("Initial Plan")[0].count("ISO-8859-1") == 1


def test_broadcast_values_do_not_require_package_on_executors(
    spark, vocabulary, monkeypatch
):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    for operator in (bpe.encode, pack_documents):
        operator(make_documents_df([(1, "a text")]), vocabulary)
    assert broadcast_values and b"edgetally" not in pickle.dumps(broadcast_values)


def test_rejects_incomplete_or_missing_vocabulary(tmp_path, monkeypatch):
    (tmp_path / "gaps").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gaps"):
        read_vocabulary(tmp_path / "gaps")
    with pytest.raises(ValueError, match="256"):
        Vocabulary((b"a",))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_vocabulary()


@settings(deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda bin_capacity: st.tuples(
            st.lists(st.integers(1, bin_capacity)), st.just(bin_capacity)
        )
    )
)
def test_segment_tree_best_fit_matches_linear_scan(case):
    sizes, capacity = case
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_loads = [load for load in loads if load + size <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(sizes))
    )
    assert sorted(
        sum(sizes[item] for item in bin_items) for bin_items in bins
    ) == sorted(loads)


def unpack_segments(packed: pa.Table, seq_len: int, end_of_text: int) -> Counter:
    """Validate position IDs and padding, then return the count of each (doc_id, offset, ids) segment."""
    segments = Counter()
    ids = as_matrix(packed)
    positions = as_matrix(packed, "position_ids")
    assert ids.shape == positions.shape == (packed.num_rows, seq_len)
    for i, row in enumerate(
        packed.select(["cu_seqlens", "doc_ids", "doc_offsets"]).to_pylist()
    ):
        cu_seqlens = row["cu_seqlens"]
        assert (
            cu_seqlens[0] == 0
            and (ids[i, cu_seqlens[-1] :] == end_of_text).all()
            and not positions[i, cu_seqlens[-1] :].any()
        )
        for doc_id, offset, start, end in zip(
            row["doc_ids"],
            row["doc_offsets"],
            cu_seqlens[:-1],
            cu_seqlens[1:],
            strict=True,
        ):
            assert positions[i, start:end].tolist() == list(range(end - start))
            segments[doc_id, offset, tuple(ids[i, start:end].tolist())] += 1
    return segments


def compute_expected_segments(
    rows: list[tuple], encode, seq_len: int, end_of_text: int
) -> Counter:
    encoded = [(doc_id, (*encode(text), end_of_text)) for doc_id, text in rows]
    return Counter(
        (doc_id, offset, ids[offset : offset + seq_len])
        for doc_id, ids in encoded
        for offset in range(0, len(ids), seq_len)
    )


def test_packing_is_lossless_and_independent_of_input_order(
    vocabulary, plain_encode, location
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(-1, "a row that comes again")] * 4000,
    ]
    write_packed(
        pack_documents(
            with_colliding_columns(make_documents_df(rows), "shard"),
            vocabulary,
            64,
            50_000,
        ),
        location,
    )
    sort_keys = [("shard", "ascending"), ("row", "ascending")]
    packed = pq.read_table(location).sort_by(sort_keys)
    end_of_text = vocabulary.end_of_text
    assert unpack_segments(packed, 64, end_of_text) == compute_expected_segments(
        rows, plain_encode, 64, end_of_text
    )
    rows_per_shard = Counter(packed["shard"].to_pylist())
    assert len(rows_per_shard) > 5 and packed["row"].to_pylist() == [
        row for size in rows_per_shard.values() for row in range(size)
    ]
    repacked = (
        pack_documents(
            make_documents_df(rows[::-1]).repartition(3), vocabulary, 64, 50_000
        )
        .toArrow()
        .sort_by(sort_keys)
    )
    assert repacked.to_pylist() == packed.to_pylist()


def test_packing_uses_uint32_for_long_sequences_and_handles_empty_input(
    vocabulary, plain_encode
):
    rows = [(1, "a b" * 40_000)]
    end_of_text = vocabulary.end_of_text
    packed = pack_documents(make_documents_df(rows), vocabulary, 70_000).toArrow()
    assert as_matrix(packed).dtype == np.uint32
    assert unpack_segments(packed, 70_000, end_of_text) == compute_expected_segments(
        rows, plain_encode, 70_000, end_of_text
    )
    assert (
        as_matrix(pack_documents(make_documents_df([]), vocabulary).toArrow()).size == 0
    )


def test_handles_batch_of_only_null_and_empty_texts(vocabulary):
    rows = [(1, None), (2, "")]
    end_of_text = vocabulary.end_of_text
    packed = pack_documents(make_documents_df(rows), vocabulary, 8).toArrow()
    assert unpack_segments(packed, 8, end_of_text) == {
        (1, 0, (end_of_text,)): 1,
        (2, 0, (end_of_text,)): 1,
    }
    assert [
        row.token_ids
        for row in bpe.encode(make_documents_df(rows), vocabulary).collect()
    ] == [[], []]


def test_packs_sample_documents_with_little_padding(spark, vocabulary, plain_encode):
    folder = get_sample_folder("sf0.01")
    end_of_text = vocabulary.end_of_text
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    ]
    packed = queries.packed_tokens(spark, folder).toArrow()
    assert unpack_segments(packed, 2048, end_of_text) == compute_expected_segments(
        rows, plain_encode, 2048, end_of_text
    )
    assert (
        sum(cu_seqlens[-1] for cu_seqlens in packed["cu_seqlens"].to_pylist())
        > 0.99 * 2048 * packed.num_rows
    )
