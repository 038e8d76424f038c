"""Pipeline that turns raw documents into a shuffled, tokenized training corpus.

Each stage takes a session, the previous stage's output, and the input table directory. All stages except the last
preserve their input columns, so a stage's output can be checkpointed and the pipeline resumed from there.
Extra columns pass through regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from edgetally.llm.language import identify_languages, learn_dictionaries
from edgetally.llm.line_dedup import remove_repeated_units
from edgetally.llm.mixing import mix_sources
from edgetally.llm.queries import SOURCE_WEIGHTS, encode_and_decode, read_table
from edgetally.llm.simhash import drop_near_duplicates
from edgetally.sources.scratch import ScratchFolder, materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, using dictionaries trained on rows labeled with ``lang``.

    Texts that are null or contain no letters are dropped. If no document has a ``lang``, the result is empty.
    """
    predictions = identify_languages(
        _alias_other_columns(docs, "text"), learn_dictionaries(docs)
    )
    return _restore_columns(docs, predictions.filter(~col("rejected")))


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate texts, keeping the lowest id in each group. Blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed for modified documents. Null and empty texts pass through unchanged.
    """
    deduped = remove_repeated_units(
        _alias_other_columns(docs, "doc_id", "text", "n_chars")
    )
    changed = col("n_removed") > 0
    recounted = deduped.withColumn(
        "n_chars", when(changed, length("text")).otherwise(col("n_chars"))
    )
    return _restore_columns(docs, recounted.filter(~changed | col("text").rlike(r"\S")))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Build one shuffled epoch, upsampling or downsampling each source (including null) to its target weight."""
    return _restore_columns(
        docs, mix_sources(_alias_other_columns(docs, "source", "text"), SOURCE_WEIGHTS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text."""
    return encode_and_decode(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_first_of_near_duplicates),
    ("substring_dedup", cut_repeated_lines),
    ("mix_sources", mix_to_target_weights),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    *cleaning_stages, (_, mix), (_, encode) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchFolder(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        mixed = materialize(mix(spark, docs, sf_dir))
    return encode(spark, mixed, sf_dir)


def _alias_other_columns(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Alias all columns except ``keep_cols`` so that an operator's output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in keep_cols else f"other_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.select(result.columns[: len(docs.columns)]).toDF(*docs.columns)
