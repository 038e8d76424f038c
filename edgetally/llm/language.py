"""Compression-based language identification.

Each language has a zstandard dictionary made of raw text in that language. A text is assigned the language whose
dictionary compresses it best. The prediction is rejected when another dictionary does almost as well, which indicates
that the text is multilingual, in an unknown language, or too short to classify.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    substring,
    xxhash64,
)

from edgetally.llm.documents import (
    field,
    unprefix_columns,
    to_utf8_bytes,
    values,
    iter_word_batches,
    prefix_columns,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 512
"""Maximum number of dictionaries to broadcast. A label column with higher cardinality is not a language column."""

_PREDICTION_SCHEMA = "lang_pred string, score double"
_EXCERPT_CHARS = 256
# Compress in independent chunks. Otherwise a long text would mostly match itself instead of the dictionary.
_CHUNK_BYTES = 2048
# zstandard stores a chunk raw unless compression saves enough, so without padding all languages tie on short texts.
_PADDING = bytes(64)
_NOT_LETTERS = (string.digits + string.punctuation).encode()
_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))


def learn_dictionaries(
    labelled_docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    documents_per_language: int = 1024,
    dictionary_bytes: int = 2**17,
) -> dict[str, bytes]:
    """Build a compression dictionary of at most ``dictionary_bytes`` for each label.

    A dictionary concatenates one excerpt from each of at most ``documents_per_language`` documents. Documents and
    excerpts are sampled by hash, so the result does not depend on row order or partitioning. Duplicate documents
    contribute one excerpt. Rows with no label or no letters are ignored, and empty input returns an empty dict.
    """
    text = field(text_column).cast("string")
    label = field(label_column).cast("string")
    start = pmod(F.hash(text), greatest(length(text) - _EXCERPT_CHARS + 1, lit(1))) + 1
    excerpts = (
        prefix_columns(labelled_docs)
        .filter((label != UNDETERMINED) & text.rlike(r"\p{L}"))
        .select(
            label.alias("label"),
            to_utf8_bytes(substring(text, start, _EXCERPT_CHARS)).alias("excerpt"),
        )
    )
    # Keep one excerpt per language and hash slot, so each task shuffles at most one row per slot.
    slot = pmod(F.hash("excerpt"), lit(documents_per_language)).alias("slot")
    sampled = excerpts.groupBy("label", slot).agg(
        min_by("excerpt", xxhash64("excerpt")).alias("excerpt")
    )
    samples = defaultdict(list)
    for row in sorted(sampled.take(MAX_LANGUAGES * documents_per_language + 1)):
        samples[row.label].append(_normalize_text(row.excerpt.decode(errors="replace")))
    if len(samples) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    return {
        language: b" ".join(texts)[:dictionary_bytes]
        for language, texts in samples.items()
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    text_column: str = "text",
) -> DataFrame:
    """Predict each row's language from its full text alone, without a shuffle. Adds these columns:

    - ``lang_pred``: the language with the smallest compressed size, with ties broken alphabetically;
    - ``score``: the margin, from 0 to 1, as the relative size reduction over the runner-up. If there is only one
      language, the baseline is compression without a dictionary;
    - ``rejected``: whether the margin is below ``min_margin``.

    If the text is null or has no letters, or there are no dictionaries, the row gets ``und`` with score 0 and is
    rejected. Duplicate rows are preserved.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(broadcast_dictionaries.value)
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        for texts in batches:
            yield pa.array(
                [
                    classifier.judge(text.decode(errors="replace"))
                    for text in values(texts)
                ],
                result_type,
            )

    # Marked nondeterministic so Catalyst does not inline the UDF into downstream filters and compress everything twice.
    scored = prefix_columns(docs).withColumn(
        "verdict", predict.asNondeterministic()(to_utf8_bytes(field(text_column)))
    )
    language = col("verdict.lang_pred")
    score = col("verdict.score")
    rejected = (language == UNDETERMINED) | (score < min_margin)
    return unprefix_columns(
        scored, {"lang_pred": language, "score": score, "rejected": rejected}
    )


def _normalize_text(text: str) -> bytes:
    """Lowercase the text, replace digits and punctuation with spaces, and collapse whitespace.

    These features say little about the language and would only break dictionary matches.
    """
    return b" ".join(
        map(b" ".join, iter_word_batches(text.lower().encode().translate(_TO_SPACES)))
    )


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._compressors = {
            language: self._compressor(content)
            for language, content in dictionaries.items()
        }
        self._unprimed = self._compressor(b"")
        self._overhead = len(self._unprimed.compress(_PADDING))

    def judge(self, text: str) -> tuple[str, float]:
        if not self._compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        words = b" " + _normalize_text(text) + b" "
        chunks = [
            words[start : start + _CHUNK_BYTES] + _PADDING
            for start in range(0, len(words), _CHUNK_BYTES)
        ]
        (best, language), *others = sorted(
            (self._size(chunks, cctx), lang) for lang, cctx in self._compressors.items()
        )
        runner_up = others[0][0] if others else self._size(chunks, self._unprimed)
        return language, max(0.0, 1 - best / runner_up)

    def _size(self, chunks: list[bytes], compressor: zstandard.ZstdCompressor) -> int:
        return max(
            1, sum(len(compressor.compress(chunk)) - self._overhead for chunk in chunks)
        )

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        # The faster strategies miss most word-length matches, which are what distinguishes languages.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            window_log=20,
            hash_log=17,
            chain_log=16,
            search_log=3,
            min_match=4,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(compression_params=params, dict_data=dictionary)
