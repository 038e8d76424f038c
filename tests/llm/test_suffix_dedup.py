import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgetally.llm import queries, suffix_dedup, suffix_sort
from edgetally.llm.documents import (
    DOCUMENT_KEY,
    field,
    with_document_key,
    to_utf8_bytes,
)
from edgetally.llm.suffix_dedup import remove_repeated_strings
from edgetally.llm.suffix_sort import Suffixes, multikey_ranks
from tests.comparing import get_sample_folder
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)


def brute_force_dedup(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(window)
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduped_bytes
    return results


def run_suffix_dedup(
    texts: dict[int, str | None], **options
) -> dict[int, tuple[list, bytes]]:
    rows = remove_repeated_strings(
        make_documents_df(texts.items()), **options
    ).collect()
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed) for row in rows
    )
    return {
        row.doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in rows
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=30, max_size=200),
    st.integers(8, 30),
)
def test_multikey_quicksort_ranks_match_builtin_sort(symbols, length):
    data = bytes(symbols)
    windows = [data[start : start + length] for start in range(len(data) - length + 1)]
    ranks = multikey_ranks(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), length
    )
    assert ranks.tolist() == [sorted(windows).index(window) for window in windows]


@pytest.mark.parametrize("length", [8, 25, 100])
def test_records_contain_each_window_exactly_once(length, monkeypatch):
    monkeypatch.setattr(suffix_sort, "_WINDOWS_AT_ONCE", 97)
    texts = [
        generate_text(1, 90).encode(),
        b"",
        b"short",
        b"\0" * 300,
        b"x" * length,
        generate_text(2, 40, "east").encode(),
    ]
    windows = [
        (
            record["doc"],
            int(record["origin"]) + column,
            bytes(record["text"][column : column + length]),
        )
        for records in Suffixes(length).records(
            [(doc_id, 0, text) for doc_id, text in enumerate(texts)]
        )
        for record in records
        for column in range(record["first"], record["last"] + 1)
    ]
    assert windows == [
        (doc_id, offset, text[offset : offset + length])
        for doc_id, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]


@pytest.mark.parametrize(
    ("length", "per_bucket"), [(100, 2**17), (100, 200), (30, 700), (9, 3000)]
)
def test_matches_brute_force_across_bucket_sizes(length, per_bucket):
    rng = random.Random(length)
    source_text = generate_text("stock", 200, "south")

    def generate_overlapping_text(seed: int) -> str:
        starts = [rng.randrange(len(source_text)) for _ in range(3)]
        return generate_text(seed, 5).join(
            source_text[start : start + rng.randrange(60, 220)] for start in starts
        )

    texts = {
        doc_id: generate_overlapping_text(doc_id)
        for doc_id in rng.sample(range(-50, 500), 60)
    }
    texts |= {600 + copy_index: texts[min(texts)] for copy_index in range(25)}
    texts |= {
        700: None,
        701: "",
        702: "a" * 900,
        703: "ab" * 300,
        704: "a" * length,
        705: "\0" * 150,
        706: "é" * 99,
    }
    assert run_suffix_dedup(
        texts, length=length, suffixes_per_bucket=per_bucket
    ) == brute_force_dedup(texts, length)


def test_duplicate_must_reach_min_length_within_one_document():
    passage = generate_text("passage", 40)[:100]
    long_text = generate_text("long", 60_000)
    texts = {
        1: passage[:50],
        2: passage[50:],
        3: passage,
        4: f"<{passage[:99]}>",
        5: f"[{passage}]",
    }
    result = run_suffix_dedup(texts | {6: f"{long_text}|{long_text[-150:]}"})
    assert [result[doc_id][0] for doc_id in (1, 2, 3, 4)] == [[]] * 4
    assert result[5] == ([(1, 101)], b"[]")
    assert result[6][1] == f"{long_text}|".encode()


def test_handles_duplicate_rows_null_ids_and_colliding_columns():
    text = generate_text("text", 40)
    other_text = generate_text("other", 40)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (None, text),
        (None, other_text),
        (3, None),
        (3, "short"),
    ]
    result = remove_repeated_strings(
        with_colliding_columns(make_documents_df(rows), "kept"), suffixes_per_bucket=4
    ).collect()
    assert_colliding_columns_preserved(result)
    assert sorted((row.doc_id or 9, row.kept.decode()) for row in result) == sorted(
        [
            (1, text),
            (1, text),
            (2, ""),
            (2, ""),
            (9, ""),
            (9, other_text),
            (3, ""),
            (3, "short"),
        ]
    )


def test_splitters_distribute_hot_key_across_buckets():
    texts = [
        (doc_id, "=" * 400 if doc_id % 3 else generate_text(doc_id, 60))
        for doc_id in range(90)
    ]
    keyed_df = with_document_key(make_documents_df(texts), "doc_id", "text")
    suffixes = Suffixes(100)
    texts_df = keyed_df.select(
        *DOCUMENT_KEY, to_utf8_bytes(field("text")).alias("text")
    )
    splitters = suffix_dedup._choose_splitters(
        suffix_dedup._sample_records(texts_df, suffixes, 1000), suffixes, 1000
    )
    records = np.concatenate(list(suffixes.records(texts_df.collect())))
    assert len(records) > 15_000
    assert (
        np.bincount(np.searchsorted(splitters, suffixes.sort_keys(records))).max()
        < 2000
    )


def test_handles_empty_input_and_rejects_invalid_length():
    assert run_suffix_dedup({}) == {}
    with pytest.raises(ValueError, match="length"):
        remove_repeated_strings(make_documents_df([]), length=7)


def test_matches_brute_force_on_sample_documents(spark):
    folder = get_sample_folder("sf0.001")
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert sorted(map(tuple, queries.suffix_dedup(spark, folder).collect())) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (spans, deduped_bytes) in brute_force_dedup(texts, 100).items()
    ]
