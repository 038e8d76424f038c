"""Byte-level BPE vocabularies in the ``.tiktoken`` format: one base64-encoded token and its rank per line."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern the vocabulary was trained with. Each match is a word that is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    tokens: tuple[bytes, ...]
    """A token's index is both its id and its merge rank. Merges with lower ranks are applied first."""

    def __post_init__(self):
        if not {bytes([byte]) for byte in range(256)} <= set(self.tokens):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @property
    def ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @property
    def end_of_text(self) -> int:
        """The end-of-text token id, which is the first id not used by a regular token."""
        return len(self.tokens)


def read_vocabulary(path: str | Path | None = None) -> Vocabulary:
    """Read a rank file, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``. Only the driver needs the file."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of a rank file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_FILE}"
        )
    lines = (
        Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE))
        .read_bytes()
        .splitlines()
    )
    entries = [line.rpartition(b" ") for line in lines if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, _, rank in entries}
    if sorted(tokens) != list(range(len(entries))):
        raise ValueError("the ranks must count from 0 without gaps or repeats")
    return Vocabulary(tuple(tokens[rank] for rank in range(len(tokens))))
