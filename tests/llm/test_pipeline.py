import hashlib
from collections import Counter

import corpus_pipeline
from edgetally.sources.scratch import materialize
from tests.comparing import get_sample_folder
from tests.llm.corpora import (
    SYLLABLES,
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)

OUTPUT_COLUMNS = ("score", "rejected", "removed", "n_removed", "copy", "shuffle_key")


def collect_stage_results(spark, docs_df) -> list[list]:
    results, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results.append(docs_df.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark):
    languages = list(SYLLABLES)
    clean_texts = {
        doc_id: generate_text(doc_id, 600, languages[doc_id % 3])
        for doc_id in range(90)
    }
    rows = [
        (doc_id, text, languages[doc_id % 3], "big" if doc_id % 10 else None, len(text))
        for doc_id, text in clean_texts.items()
    ]
    unique_text = generate_text("own", 30_000)
    duplicate_passage = ". ".join(clean_texts[3].split(". ")[:8]) + "."
    edge_cases = {
        100: None,
        101: "",
        102: "1 2 3",
        103: clean_texts[0],
        104: f"{clean_texts[0]} end",
        105: f"{unique_text} {duplicate_passage}",
    }
    edge_cases |= {106: duplicate_passage, None: generate_text("no id", 80)}
    docs_df = with_colliding_columns(
        make_documents_df([*rows, rows[5], *edge_cases.items()]), *OUTPUT_COLUMNS
    )
    language_filtered, doc_deduped, line_deduped, mixed, encoded = (
        collect_stage_results(spark, docs_df)
    )

    assert Counter(row.doc_id for row in language_filtered) == Counter(
        [*clean_texts, 5, 103, 104, 105, 106, None]
    )
    assert Counter(row.doc_id for row in doc_deduped) == Counter(
        [*clean_texts, 105, 106, None]
    )
    texts = {row.doc_id: row.text for row in line_deduped}
    assert texts == clean_texts | {105: unique_text, None: edge_cases[None]}
    assert all(
        row.n_chars == len(row.text) for row in line_deduped if row.doc_id is not None
    )
    assert set(mixed) < set(line_deduped) and len(mixed) > len(set(mixed))
    assert_colliding_columns_preserved(mixed, *OUTPUT_COLUMNS)
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert all(len(row.token_bytes) == 4 * row.n_tokens for row in encoded)


def test_removes_short_duplicate_lines_and_drops_blank_documents(spark):
    docs_df = make_documents_df(
        [
            (1, "Home\nHelp\nOne", None, None, 13),
            (2, "Home\nHelp\nTwo"),
            (3, "Help\n\nHome"),
        ]
    )
    rows = sorted(
        corpus_pipeline.cut_repeated_lines(spark, docs_df, "unused").collect()
    )
    assert [(row.doc_id, row.text, row.n_chars) for row in rows] == [
        (1, "Home\nHelp\nOne", 13),
        (2, "Two", 3),
    ]


def test_handles_empty_corpus(spark):
    assert collect_stage_results(spark, make_documents_df([])) == [[]] * 5


def test_runs_end_to_end_on_sample_documents(spark):
    rows = corpus_pipeline.run(spark, get_sample_folder("sf0.001")).collect()
    assert 120 < len(rows) < 260 and all(row.n_tokens > 0 for row in rows)
