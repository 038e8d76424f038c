"""Vectorized BPE pre-tokenization: split a batch of texts into words without creating a Python object per word."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

# Suffixes that the split pattern treats as separate words.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_BYTES_PER_BATCH = 2**18


def build_character_classes() -> np.ndarray:
    """Build the lookup table from code point to character class used by ``WordSplitter``.

    Each Unicode version adds letters and digits, so the classes are derived from tiktoken, which downstream models
    use to split their input. This relies on tiktoken encoding only what its pattern matches and dropping the rest.
    """
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        encoding = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = encoding.decode(encoding.encode_ordinary(characters))
        char_classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return char_classes


class WordSplitter:
    """Matches ``vocabulary.SPLIT_PATTERN`` using array operations, about ten times faster than a regex search.

    A word is a run of letters, digits, whitespace or other characters. The last whitespace character before a word is
    split from its run, and is prepended to that word if it is a plain space. A contraction is a separate word if it
    begins at a word boundary.
    """

    def __init__(self, char_classes: np.ndarray):
        self._kinds = char_classes
        self._ascii_kinds = char_classes[:128].tobytes() + bytes(128)

    def split(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Split each UTF-8 text into words. The result shares the input's data buffer."""
        offsets, data = unpack_binary_array(texts)
        word_offsets = [
            self._starts(data[batch[0] : batch[-1]], batch - batch[0]) + batch[0]
            for batch in _iter_batch_offsets(offsets)
        ]
        word_offsets = np.concatenate([*word_offsets, offsets[-1:]])
        return pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, offsets).astype(np.int32),
            pack_binary_array(word_offsets, data),
        )

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(
            bytearray(data).translate(self._ascii_kinds), np.uint8
        )
        lead_offsets, widths, code_points = _decode_multibyte_characters(data)
        for i in range(4):
            char_classes.put(
                lead_offsets[widths > i] + i,
                self._kinds.take(code_points[widths > i], mode="clip"),
                mode="clip",
            )

        is_start = np.ones(len(data) + 1, bool)
        is_space_end = np.zeros(len(data), bool)
        is_start[1:-1] = char_classes[1:] != char_classes[:-1]
        is_space_end[:-1] = (char_classes[:-1] == _SPACE) & is_start[1:-1]
        is_space_end[offsets - 1] = False
        is_start[:-1] |= is_space_end & (data < 128)
        is_start[
            lead_offsets[is_space_end.take(lead_offsets + widths - 1, mode="clip")]
        ] = True
        is_start[1:] &= ~(is_space_end & (data == ord(" ")))
        is_start[offsets] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        remaining_bytes = (
            offsets[np.searchsorted(offsets, apostrophes, side="right")] - apostrophes
        )
        for contraction in _CONTRACTIONS:
            matches = apostrophes[remaining_bytes >= len(contraction)]
            for i, byte in enumerate(contraction):
                matches = matches[data[matches + i] == byte]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        return np.flatnonzero(is_start[:-1]).astype(np.int32)


def unpack_binary_array(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of an Arrow binary array as NumPy arrays."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return offsets, np.frombuffer(data or b"", np.uint8, offsets[-1])


def pack_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _iter_batch_offsets(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield offsets for small batches of complete texts, so that the working set fits in the CPU cache."""
    offsets = np.unique(offsets)
    while len(offsets) > 1:
        batch_size = min(
            np.searchsorted(offsets - offsets[0], _BYTES_PER_BATCH), len(offsets) - 1
        )
        yield offsets[: batch_size + 1]
        offsets = offsets[batch_size:]


def _decode_multibyte_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lead byte offset, width in bytes and code point of each non-ASCII character."""
    lead_offsets = np.flatnonzero(data >= 0b11000000)
    lead_bytes = data[lead_offsets].astype(np.int32)
    widths = 2 + (lead_bytes >= 0b11100000) + (lead_bytes >= 0b11110000)
    code_points = lead_bytes & (0b01111111 >> widths)
    for i in range(1, 4):
        code_points = np.where(
            widths > i,
            code_points << 6 | data.take(lead_offsets + i, mode="clip") & 0b00111111,
            code_points,
        )
    return lead_offsets, widths, code_points
