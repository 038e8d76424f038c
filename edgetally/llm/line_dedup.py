"""Hash-based deduplication of lines, paragraphs and passages.

Texts are split into units, which are normalised and hashed to 128 bits. Units are grouped by digest across the corpus,
the first occurrence is kept, and the others are removed at their original offsets. Only digests and offsets are
shuffled for grouping; the texts are shuffled once, to join them with the spans to remove.

A duplicate passage is often embedded in a longer line, where whole-line matching misses it, so runs of sentences within
a line are also units. Long sentences are split further by content-defined chunking, so a passage gets the same
boundaries at any position, even without punctuation. Each part has at most 12 words.
"""

import re
import zlib
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from edgetally.llm.documents import (
    DOCUMENT_KEY,
    iter_unique_documents,
    field,
    with_document_key,
    unprefix_columns,
    to_utf8_bytes,
)
from edgetally.llm.spans import remove_spans, merge_spans
from edgetally.sources.scratch import materialize

# Each match is one unit, including its trailing newlines.
UNIT_PATTERNS = {
    "line": rb"[^\n]+\n?|\n",
    "paragraph": rb"(?:[^\n]++|\n(?![ \t\r]*\n))++(?:\n(?:[ \t\r]*\n)++)?|\n",
}

# Sentence-ending punctuation in Latin, Arabic, Devanagari and East Asian scripts.
_SENTENCE_TERMINATORS = ".!?؟।。！？"
_SENTENCE = re.compile(
    f"[^{_SENTENCE_TERMINATORS}]++[{_SENTENCE_TERMINATORS}]*+|[{_SENTENCE_TERMINATORS}]++"
)
_WORD = re.compile(r"\s*\S+")
_LONG_SENTENCE_BYTES = 100
_WORDS_PER_PART = 6
_MAX_PART_WORDS = 12
_UTF8_ERROR_HANDLER = "surrogateescape"
_UNITS_PER_BATCH = 2**17


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_bytes: int = 1,
    passage_bytes: int | None = 100,
    rank_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate text units across the corpus, keeping the first occurrence of each.

    Each ``line`` or ``paragraph`` of at least ``min_bytes`` is a unit; by default none is too short. Within it, each
    sentence also starts a passage unit: the shortest run of whole sentences with at least ``passage_bytes`` (``None``
    disables these). Units are measured and compared after case folding, collapsing whitespace and removing whitespace
    between sentences. Occurrences are ordered by the optional numeric or timestamp ``rank_column``, then id, then
    offset, ascending with nulls last. Duplicates are detected on the original input, before any removal.

    Every row is returned with its deduplicated text, its other columns unchanged, and these added columns:

    - ``removed``: the merged removed spans, as half-open UTF-8 byte offsets ``start`` and ``end`` in the original;
    - ``n_removed``: their total size in bytes.

    Null texts stay null. Blank units are always kept, and are all that remains of a fully duplicated text. Rows with
    the same id and text count as one document with their lowest rank, and get the same result. Long texts are
    processed in full.
    """
    if unit not in UNIT_PATTERNS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_PATTERNS)}")
    rows = with_document_key(docs, id_column, text_column)
    text = field(text_column)
    rank = (field(rank_column) if rank_column else lit(None)).cast("double")
    texts = rows.select(
        *DOCUMENT_KEY,
        coalesce(rank, lit(float("nan"))).alias("rank"),
        to_utf8_bytes(text).alias("text"),
    )
    min_unit_bytes = max(1, min(min_bytes, passage_bytes or min_bytes))
    units = _hash_units(
        texts, re.compile(UNIT_PATTERNS[unit]), min_unit_bytes, passage_bytes
    )
    deduped = remove_spans(
        rows,
        materialize(merge_spans(_find_duplicate_units(units))),
        to_utf8_bytes(text),
    )
    remaining = when(text.isNotNull(), col("kept").cast("string"))
    return unprefix_columns(
        deduped,
        {
            text_column: remaining,
            "removed": col("removed"),
            "n_removed": col("n_removed"),
        },
    )


def _hash_units(
    texts: DataFrame, pattern: re.Pattern, min_bytes: int, passage_bytes: int | None
) -> DataFrame:
    """Return each unit's location and its digest, split into ``high`` and ``low``.

    Partitions are sorted, so a task can identify most duplicates of a frequent unit locally. These get a nonzero
    ``salt`` to avoid skew. Only the first occurrence in each batch is left unsalted and compared across the corpus.
    """

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_metadata = []
        unit_counts = []
        digests = []
        offsets = []
        for *metadata, text in iter_unique_documents(batches):
            previous_count = len(digests)
            for normalised, start, end in _iter_units(
                text, pattern, min_bytes, passage_bytes
            ):
                digests.append(xxhash.xxh3_128_digest(normalised))
                offsets += start, end
            doc_metadata.append(metadata)
            unit_counts.append(len(digests) - previous_count)
            if len(digests) >= _UNITS_PER_BATCH:
                yield _to_record_batch(doc_metadata, unit_counts, digests, offsets)
                doc_metadata = []
                unit_counts = []
                digests = []
                offsets = []
        if digests:
            yield _to_record_batch(doc_metadata, unit_counts, digests, offsets)

    schema = "doc long, variant long, rank double, start int, end int, high long, low long, salt long"
    return texts.sortWithinPartitions("rank", *DOCUMENT_KEY).mapInArrow(
        hash_texts, schema
    )


def _iter_units(
    text: bytes, pattern: re.Pattern, min_bytes: int, passage_bytes: int | None
) -> Iterator[tuple[bytes, int, int]]:
    for match in pattern.finditer(text):
        sentences = list(
            _split_sentences(match[0].rstrip().decode(errors=_UTF8_ERROR_HANDLER))
        )
        normalised = b"".join(part for part, _ in sentences)
        if len(normalised) >= min_bytes:
            yield normalised, *match.span()
        if not passage_bytes or len(normalised) <= passage_bytes:
            continue
        parts, sizes = zip(*sentences)
        bounds = list(accumulate(map(len, parts), initial=0))
        offsets = list(accumulate(sizes, initial=match.start()))
        first = 0
        for stop, bound in enumerate(bounds):
            while bound - bounds[first] >= passage_bytes:
                if bound - bounds[first] < len(normalised):
                    yield normalised[bounds[first] : bound], offsets[first], offsets[
                        stop
                    ]
                first += 1


def _split_sentences(unit: str) -> Iterator[tuple[bytes, int]]:
    """Yield each sentence's normalised bytes and original size, splitting long ones at content-defined boundaries."""
    for sentence in _SENTENCE.findall(unit):
        normalised = " ".join(sentence.casefold().split()).encode(
            "utf-8", _UTF8_ERROR_HANDLER
        )
        if len(normalised) <= _LONG_SENTENCE_BYTES:
            yield normalised, len(sentence.encode("utf-8", _UTF8_ERROR_HANDLER))
            continue
        start = 0
        words = normalised.split(b" ")
        original_words = _WORD.findall(sentence.rstrip())
        for stop in _find_part_boundaries(words):
            size = len(
                "".join(original_words[start:stop]).encode("utf-8", _UTF8_ERROR_HANDLER)
            )
            yield b" " * (start > 0) + b" ".join(words[start:stop]), size
            start = stop


def _find_part_boundaries(words: list[bytes]) -> list[int]:
    """Return the exclusive end index of each part in ``words``.

    A part ends after a word whose checksum is divisible by ``_WORDS_PER_PART``. In any window of ``_MAX_PART_WORDS``
    words with no such word, a part ends after each word with the minimum checksum. Both rules are position-independent.
    """
    checksums = list(map(zlib.crc32, words[:-1]))
    boundaries = [
        i for i, checksum in enumerate(checksums, 1) if checksum % _WORDS_PER_PART == 0
    ] + [len(words)]
    extra_boundaries = set()
    for start, stop in pairwise([0, *boundaries]):
        for first in range(start, stop - _MAX_PART_WORDS):
            window = checksums[first : first + _MAX_PART_WORDS]
            min_checksum = min(window)
            extra_boundaries.update(
                i
                for i, checksum in enumerate(window, first + 1)
                if checksum == min_checksum
            )
    return sorted([*boundaries, *extra_boundaries])


def _to_record_batch(
    doc_metadata: list, counts: list[int], digests: list[bytes], offsets: list[int]
) -> pa.RecordBatch:
    doc, variant, rank = (np.repeat(column, counts) for column in zip(*doc_metadata))
    start, end = np.array(offsets, np.int32).reshape(-1, 2).T
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    order = np.argsort(high, kind="stable")
    previous, current = order[:-1], order[1:]
    duplicates = current[
        (high[previous] == high[current]) & (low[previous] == low[current])
    ]
    salt = np.zeros(len(doc), np.int64)
    salt[duplicates] = (doc[duplicates] ^ variant[duplicates]) | 1
    location = {
        "doc": doc,
        "variant": variant,
        "rank": rank,
        "start": start,
        "end": end,
    }
    return pa.record_batch({**location, "high": high, "low": low, "salt": salt})


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    digest_window = Window.partitionBy("high", "low", "salt").orderBy(
        "rank", *DOCUMENT_KEY, "start"
    )
    location = struct(*DOCUMENT_KEY, "start")
    earliest = F.first(location).over(
        digest_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return units.withColumn("earliest", earliest).filter(
        (col("salt") != 0) | (location != col("earliest"))
    )
