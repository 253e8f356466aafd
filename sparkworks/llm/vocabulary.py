"""Load published byte-level ``.tiktoken`` vocabularies (one base64 token and rank per line)."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MULTILINGUAL_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex for the vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read a local vocabulary file and return its tokens in rank order.

    Defaults to the multilingual vocabulary in the ``TOKENIZER_DIR`` directory. Ranks must be
    contiguous from 0, and every single byte must have a token so that any text can be encoded.
    """
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"name a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
            )
        path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], MULTILINGUAL_FILE)
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
    tokens = [tokens_by_rank.get(rank) for rank in range(len(tokens_by_rank))]
    if None in tokens or len(set(tokens)) < len(tokens):
        raise ValueError(
            f"the ranks in {path} must run from 0 and name different tokens"
        )
    if sum(len(token) == 1 for token in tokens) < 256:
        raise ValueError(f"{path} lacks a token for some single byte")
    return tokens
