"""Queries that run each operator with its production settings, given a SparkSession and a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
)

from edgetally.llm import bpe
from edgetally.llm.documents import to_utf8_bytes
from edgetally.llm.html_text import extract_text
from edgetally.llm.language import identify_languages, learn_dictionaries
from edgetally.llm.line_dedup import remove_repeated_units
from edgetally.llm.mixing import mix_sources, tempered_weights
from edgetally.llm.neighbours import build_index, nearest_neighbours
from edgetally.llm.packing import pack_documents, write_packed
from edgetally.llm.simhash import near_duplicate_groups
from edgetally.llm.suffix_dedup import remove_repeated_strings
from edgetally.llm.top_k import top_inner_products
from edgetally.llm.vocabulary import read_vocabulary
from edgetally.session import SMALL_ARROW_BATCHES, apply_defaults
from edgetally.sources.inputs import repartition_for_parallelism
from edgetally.sources.scratch import ScratchFolder

SOURCE_WEIGHTS = tempered_weights(0.5)
"""Target weights are proportional to the square root of each source's size, so that no single source dominates."""

TOP_INNER_PRODUCTS_SQL = """
WITH integers AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT asking.vec_id AS query_id, offered.vec_id, list_dot_product(asking.vector, offered.vector)::BIGINT AS score
    FROM integers AS asking
    JOIN integers AS offered ON len(asking.vector) = len(offered.vector) AND asking.vec_id <> offered.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""
"""DuckDB reference query that gives the expected output of ``exact_top_matches``."""


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return repartition_for_parallelism(spark.read.parquet(f"{folder}/{table}.parquet"))


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, returning each document's removal counts and a hash of its remaining bytes."""
    return remove_repeated_strings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        length(to_utf8_bytes(col("text"))).cast("long").alias("n_bytes"),
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from dictionary training."""
    is_held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )
    docs_df = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    predictions_df = identify_languages(
        docs_df, learn_dictionaries(docs_df.filter(~col("held_out")))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return one shuffled epoch of documents, with each source sampled at its target weight."""
    return mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return extract_text(read_table(spark, folder, "pages")).drop("html")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences and reporting the removed positions."""
    deduped_df = remove_repeated_units(read_table(spark, folder, "documents"))
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into rows of 2,048 token ids, write them to a scratch folder and read them back."""
    packed_df = pack_documents(
        read_table(spark, folder, "documents"), read_vocabulary()
    )
    output_path = ScratchFolder(spark) / "ids"
    write_packed(packed_df, output_path)
    return spark.read.schema(packed_df.schema).parquet(output_path)


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find 10 approximate nearest neighbours for each vector whose id is divisible by 100."""
    embeddings_df = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(
        embeddings_df.filter(col("vec_id") % 100 == 0), build_index(embeddings_df)
    )


def exact_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 integer inner products for each vector whose id is divisible by 20."""
    embeddings_df = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_inner_products(
        embeddings_df.filter(col("vec_id") % 20 == 0), embeddings_df
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded bytes."""
    return encode_and_decode(read_table(spark, folder, "documents")).drop("token_bytes")


def encode_and_decode(docs_df: DataFrame) -> DataFrame:
    """Return the ``bpe_round_trip`` columns plus ``token_bytes``, the token ids as little-endian uint32 values."""
    apply_defaults(docs_df.sparkSession, SMALL_ARROW_BATCHES)
    vocabulary = read_vocabulary()
    return bpe.encode(docs_df.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2(bpe.decode(col("token_ids"), vocabulary), 256).alias("decoded_sha256"),
        "token_bytes",
    )
