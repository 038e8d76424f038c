import zlib

import pyarrow.parquet as pq
import pytest

from edgetally.llm import language, queries
from edgetally.llm.language import identify_languages, learn_dictionaries
from tests.comparing import get_sample_folder
from tests.llm.corpora import (
    SYLLABLES,
    assert_colliding_columns_preserved,
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_colliding_columns,
)

LABELLED_DOCS = [
    (seed, generate_text(seed, 60, lang), lang)
    for lang in SYLLABLES
    for seed in range(80)
]


@pytest.fixture(scope="module")
def dictionaries() -> dict[str, bytes]:
    return learn_dictionaries(make_documents_df(LABELLED_DOCS))


def predict_languages(
    texts: list[str | None], dictionaries: dict[str, bytes], **options
) -> list[tuple]:
    rows = (
        identify_languages(make_documents_df(enumerate(texts)), dictionaries, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert all(0 <= row.score <= 1 for row in rows)
    return [(row.lang_pred, row.rejected) for row in rows]


def test_identifies_unseen_texts_regardless_of_case_and_length(dictionaries):
    cases = [
        (generate_text("new", num_words, lang), lang)
        for lang in SYLLABLES
        for num_words in (5, 100, 50_000)
    ]
    cases.append(
        (generate_text("new", 30, "south").upper().replace(" ", "!! "), "south")
    )
    assert predict_languages([text for text, _ in cases], dictionaries) == [
        (lang, False) for _, lang in cases
    ]


def test_prediction_uses_full_text(dictionaries):
    assert predict_languages(
        [f"{generate_text(1, 2000, 'north')} {generate_text(1, 8000, 'south')}"],
        dictionaries,
    ) == [("south", False)]


def test_low_margin_predictions_are_rejected_but_keep_label(dictionaries):
    mixed_text = " ".join(
        generate_text(f"mixed{part}", 8, lang)
        for part in range(40)
        for lang in ("north", "south")
    )
    result = predict_languages(
        [mixed_text, "これは試験のために作った文です" * 5], dictionaries, min_margin=0.1
    )
    assert [(lang in SYLLABLES, rejected) for lang, rejected in result] == [
        (True, True)
    ] * 2


def test_ties_break_alphabetically_and_single_language_is_accepted(dictionaries):
    north_dictionary = dictionaries["north"]
    text = generate_text("tie", 50)
    assert predict_languages(
        [text], {"b": north_dictionary, "a": north_dictionary}
    ) == [("a", True)]
    assert predict_languages([text], {"north": north_dictionary}) == [("north", False)]


def test_texts_without_letters_are_undetermined(dictionaries):
    assert (
        predict_languages([None, "", " \n", "12 + ½ = 😀"], dictionaries, min_margin=0)
        == [("und", True)] * 4
    )


def test_training_ignores_row_order_duplicates_and_invalid_rows(dictionaries):
    invalid_rows = [
        (1, None, "west"),
        (2, "404", "west"),
        (None, generate_text("unlabelled", 40), None),
        (3, "what", "und"),
    ]
    docs_df = with_colliding_columns(
        make_documents_df(
            [*invalid_rows, *LABELLED_DOCS[::-1], *LABELLED_DOCS[:1] * 100]
        )
    )
    assert learn_dictionaries(docs_df) == dictionaries


def test_enforces_dictionary_size_and_language_limits(monkeypatch):
    assert set(
        map(
            len,
            learn_dictionaries(
                make_documents_df(LABELLED_DOCS), dictionary_bytes=500
            ).values(),
        )
    ) == {500}
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        learn_dictionaries(make_documents_df(LABELLED_DOCS), documents_per_language=4)


def test_handles_empty_and_minimal_inputs(dictionaries):
    assert learn_dictionaries(make_documents_df([])) == {}
    assert predict_languages(["some words"], {}) == [("und", True)]
    assert (
        predict_languages(
            ["a"], learn_dictionaries(make_documents_df([(1, "a", "tiny")]))
        )[0][0]
        == "tiny"
    )
    assert predict_languages([], dictionaries) == []


def test_preserves_duplicate_rows_and_extra_columns_without_shuffle(dictionaries):
    predictions_df = identify_languages(
        with_colliding_columns(make_documents_df(LABELLED_DOCS[:1] * 2), "score"),
        dictionaries,
    )
    accepted_df = predictions_df.filter("NOT rejected")
    rows = accepted_df.collect()
    plan = get_executed_plan(accepted_df)
    assert_colliding_columns_preserved(rows)
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].score > 0.1
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_held_out_accuracy_on_sample_documents(spark):
    folder = get_sample_folder("sf0.01")
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }
    rows = queries.language_id(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)
