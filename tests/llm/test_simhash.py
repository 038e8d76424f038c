import random
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import xxhash

from edgetally.llm import queries
from edgetally.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from edgetally.session import default_settings
from edgetally.sources.scratch import ScratchFolder
from tests.comparing import get_sample_folder
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    table,
    with_colliding_columns,
)

UINT64_MASK = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = regex.findall(
        r"[^\x20\x09-\x0D]+",
        regex.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & UINT64_MASK).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: dict) -> dict[int, tuple[int, int]]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[src], fingerprints[dst]) <= 3
    ]
    return {
        doc_id: (fingerprints[doc_id], component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    }


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    outer_masks = covering_masks(radius)
    assert len(outer_masks) == 2 ** (radius + 1) - 1 and all(
        hamming_distance(mask, 0) >= 32 for mask in outer_masks
    )
    for base_mask in (0, outer_masks[0], outer_masks[-1]):
        masks, free_bits = covering_masks(radius, base_mask), [
            1 << bit for bit in range(64) if not base_mask >> bit & 1
        ]
        assert all(
            any(not mask & sum(flipped_bits) for mask in masks)
            for flipped_bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize("bucket_size", [1024, 12])
def test_skewed_buckets_preserve_connected_components(spark, bucket_size):
    rng = random.Random(3)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(30), rng.randint(4, 6)))
        for _ in range(900)
    ]
    fingerprints = sorted(
        {-0x1234_5678_9ABC_DEF0 ^ flip_mask for flip_mask in flip_masks}
    )
    fingerprints_df = table(
        pa.schema({"fingerprint": pa.int64()}), [(value,) for value in fingerprints]
    )
    with ScratchFolder(spark) as scratch, default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        edges = link_fingerprints(fingerprints_df, 3, bucket_size, scratch).collect()
    reference_edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 3
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)
    assert (
        20
        < len(
            set(reference_connected_components(fingerprints, reference_edges).values())
        )
        < len(fingerprints) / 2
    )


def test_groups_match_brute_force():
    base_words = generate_text("base", 400).split()
    texts = {
        doc_id: " ".join(
            base_words[:doc_id] + ["edit"] * (doc_id % 7) + base_words[doc_id:]
        )
        for doc_id in range(5, 300, 5)
    }
    texts |= {doc_id: generate_text(doc_id, 50, "east") for doc_id in range(400, 420)}
    edge_cases = [
        None,
        "",
        " \t\x0b\n",
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a\xa0b\x1cc",
        "A\r\nb  c",
        generate_text("long", 40_000),
    ]
    texts |= dict(enumerate(edge_cases, -20))
    rows = near_duplicate_groups(
        with_colliding_columns(make_documents_df(texts.items()), "fingerprint")
    ).collect()
    assert {
        row.doc_id: (row.fingerprint & UINT64_MASK, row.component_id) for row in rows
    } == brute_force_clusters(texts)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids():
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (4, text_a, "b"),
        (4, text_a, "a"),
        (4, text_a, "a"),
        (7, text_a),
        (None, text_a),
        (7, text_b),
        (None, text_c),
        (None, text_c),
    ]
    groups = near_duplicate_groups(make_documents_df(rows)).collect()
    assert sorted((row.doc_id or 0, row.component_id or 0) for row in groups) == sorted(
        [(4, 4), (4, 4), (4, 4), (7, 4), (0, 4), (7, 7), (0, 0), (0, 0)]
    )
    deduped_rows = drop_near_duplicates(
        with_colliding_columns(make_documents_df(rows), "listings")
    ).collect()
    assert_colliding_columns_preserved(deduped_rows, "listings")
    assert len(deduped_rows) == 3 and {row[:3] for row in deduped_rows} == {
        (4, text_a, "a"),
        (7, text_b, None),
        (None, text_c, None),
    }


def test_handles_empty_input():
    assert near_duplicate_groups(make_documents_df([])).collect() == []


def test_matches_brute_force_on_sample_documents(spark):
    folder = get_sample_folder("sf0.001")
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, (fingerprint, component_id) in brute_force_clusters(texts).items()
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, folder).collect())
    ) == sorted(expected)
