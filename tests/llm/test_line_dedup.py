import random
import re
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from edgetally.llm import line_dedup, queries
from edgetally.llm.documents import (
    DOCUMENT_KEY,
    field,
    with_document_key,
    to_utf8_bytes,
)
from edgetally.llm.line_dedup import remove_repeated_units
from tests.comparing import get_sample_folder
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)

BOILERPLATE_LINE = "Subscribe to our newsletter, señor"


def deduplicate_texts(rows, **options) -> list[str | None]:
    return [
        row.text
        for row in sorted(
            remove_repeated_units(make_documents_df(rows), **options).collect()
        )
    ]


def remove_spans(text: str, spans: list) -> str:
    data = bytearray(text.encode())
    for start, end in reversed(spans):
        del data[start:end]
    return data.decode()


@pytest.mark.parametrize(("options", "least"), [({}, 1), ({"min_bytes": 20}, 20)])
def test_line_dedup_matches_brute_force_and_reports_original_offsets(options, least):
    rng = random.Random(5)
    line_pool = [
        generate_text(seed, rng.randint(1, 7), "south") for seed in range(150)
    ] + ["", "  "]
    formatters = [
        str,
        str.upper,
        lambda line: f" {line}\r",
        lambda line: line.replace(" ", " \t"),
    ]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(line_pool, k=6))
        for _ in range(80)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append("")
        for line in re.findall(".*\n?", text):
            normalized = " ".join(line.lower().split())
            expected[-1] += (
                "" if normalized in seen and len(normalized.encode()) >= least else line
            )
            seen.add(normalized)
    rows = sorted(
        remove_repeated_units(
            make_documents_df(reversed(list(enumerate(texts)))), **options
        ).collect()
    )
    assert [row.text for row in rows] == expected != texts
    assert [
        remove_spans(text, row.removed) for text, row in zip(texts, rows)
    ] == expected
    assert all(
        span.end < next_span.start
        for row in rows
        for span, next_span in zip(row.removed, row.removed[1:])
    )


def test_removes_short_duplicate_lines():
    menu = "Home\nAbout us\n©\nx\n"
    texts = [menu, f"{menu}News", menu, "Again.\n" * 200, f"{menu}\n{menu}"]
    assert deduplicate_texts(enumerate(texts)) == [menu, "News", "", "Again.\n", "\n"]


def test_removes_inline_duplicate_passage_at_sentence_boundaries():
    passage = generate_text("passage", 56)
    prefix = generate_text("before", 16)
    suffix = generate_text("after", 16)
    texts = [
        f"{generate_text(1, 16)} {passage}",
        f"{prefix} {passage} {suffix}",
        f"glued{passage}on",
        generate_text("clean", 300),
    ]
    first_sentence = passage[: passage.index(".") + 1]
    assert deduplicate_texts(enumerate(texts)) == [
        texts[0],
        f"{prefix} {suffix}",
        f"glued{first_sentence}on",
        texts[3],
    ]
    assert deduplicate_texts(enumerate(texts), passage_bytes=None) == texts


def test_removes_unpunctuated_duplicate_passage_at_word_boundaries():
    passage, prefix, suffix = (
        generate_text(seed, 80).replace(".", "")
        for seed in ("passage", "before", "after")
    )
    first, second = deduplicate_texts(
        enumerate([f"{passage} and so on", f"{prefix} {passage.upper()} {suffix}"])
    )
    assert first == f"{passage} and so on"
    assert (
        second.startswith(prefix)
        and second.endswith(suffix)
        and len(second.split()) < 80 + 20 + 80
    )


def test_removes_duplicate_passage_without_hash_based_chunk_boundaries():
    words = generate_text("passage", 200).replace(".", "").lower().split()
    passage = " ".join(
        word for word in words if zlib.crc32(word.encode()) % line_dedup._WORDS_PER_PART
    )
    texts = [f"one {passage} two", f"three four five {passage.upper()} six"]
    first, second = deduplicate_texts(enumerate(texts))
    assert first == texts[0]
    assert (
        second.startswith("three four five")
        and second.endswith("six")
        and len(second.split()) <= 4 + 2 * 12
    )


@pytest.mark.parametrize("pattern", ["and ", "and so "])
def test_removes_runs_of_repeated_words(pattern):
    # These repeated-word runs are synthetic test data.
    _, second = deduplicate_texts(
        enumerate([f"one {pattern * 150}two", f"three {pattern * 85}four"])
    )
    assert (
        second.startswith("three")
        and second.endswith("four")
        and len(second.split()) <= 2 + 2 * 12
    )


def test_paragraph_dedup_ignores_line_wrapping():
    texts = [
        f"{BOILERPLATE_LINE}\n\nfirst",
        f"second\n \n{BOILERPLATE_LINE.replace(' ', chr(10), 2)}\n\n\nlast",
        f"{BOILERPLATE_LINE}\nand more",
    ]
    assert deduplicate_texts(enumerate(texts), unit="paragraph") == [
        texts[0],
        "second\n \nlast",
        texts[2],
    ]
    with pytest.raises(ValueError, match="unit"):
        deduplicate_texts([], unit="page")


def test_rank_column_takes_precedence_over_doc_id():
    rows = [
        (doc_id, BOILERPLATE_LINE, None, None, rank)
        for doc_id, rank in [(1, None), (2, 9), (3, 4), (4, 4)]
    ]
    assert deduplicate_texts(rows, rank_column="n_chars") == [
        "",
        "",
        BOILERPLATE_LINE,
        "",
    ]


def test_handles_edge_case_rows():
    long_text = generate_text("long", 100_000)
    rows = [
        (1, BOILERPLATE_LINE),
        (1, BOILERPLATE_LINE),
        (None, BOILERPLATE_LINE),
        (2, None),
        (3, ""),
        (4, "\n\n"),
        (5, f"{long_text}\n{BOILERPLATE_LINE}"),
    ]
    rows += [(6, "A line that its own text repeats\n" * 30_000), (6, "short")]
    result = remove_repeated_units(
        with_colliding_columns(make_documents_df(rows), "removed", "salt")
    ).collect()
    assert_colliding_columns_preserved(result, "salt")
    assert sorted(((row.doc_id or 9, row.text) for row in result), key=str) == [
        *[
            (1, BOILERPLATE_LINE),
            (1, BOILERPLATE_LINE),
            (2, None),
            (3, ""),
            (4, "\n\n"),
            (5, f"{long_text}\n"),
        ],
        *[(6, "A line that its own text repeats\n"), (6, "short"), (9, "")],
    ]
    assert deduplicate_texts([]) == []


def test_line_shared_by_all_documents_does_not_cause_skew():
    keyed_df = with_document_key(
        make_documents_df(
            (doc_id, BOILERPLATE_LINE) for doc_id in range(3000)
        ).repartition(3),
        "doc_id",
        "text",
    )
    texts_df = keyed_df.select(
        *DOCUMENT_KEY,
        lit(0.0).alias("rank"),
        to_utf8_bytes(field("text")).alias("text"),
    )
    units_df = line_dedup._hash_units(
        texts_df, re.compile(line_dedup.UNIT_PATTERNS["line"]), 20, 100
    )
    assert (
        units_df.groupBy("high", "low", "salt").count().agg(F.max("count")).first()[0]
        == 3
    )


def test_removes_all_duplicate_lines_from_sample_documents(spark):
    folder = get_sample_folder("sf0.01")
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }
    rows = sorted(queries.line_dedup(spark, folder).collect())
    seen = set()
    assert [row.doc_id for row in rows] == sorted(texts)
    for row in rows:
        assert row.text == remove_spans(
            texts[row.doc_id], row.removed
        ) and row.n_chars == len(row.text)
        for line in re.finditer(rb".*\S.*", texts[row.doc_id].encode()):
            assert line[0] not in seen or any(
                start <= line.start() and line.end() <= end
                for start, end in row.removed
            )
            seen.add(line[0])
    assert sum(len(row.text) for row in rows) > 0.7 * sum(map(len, texts.values()))
