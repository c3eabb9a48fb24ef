"""Public byte-pair vocabularies for the operators that need token ids or counts."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Byte-level pairs learnt on many languages.
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path(name: str = DEFAULT_VOCABULARY, folder: str | None = None) -> str:
    """Path of a rank file; the folder defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """The rank file's bytes, read once on the driver and shipped to the tasks (about 1 MB)."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def encoding_of(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, built once per Python worker."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
