"""Tokenization and word counts. Case, punctuation and Unicode form are never normalized."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.functions.text import space_pieces, words

Tokenizer = Literal["whitespace", "space"]

_TOKENIZERS = {"whitespace": words, "space": space_pieces}


def explode_words(
    rows: DataFrame, column: str = "line", tokenizer: Tokenizer = "whitespace"
) -> DataFrame:
    """Explode text into one row per token, replacing ``column`` with ``word``.

    The ``whitespace`` tokenizer splits on runs of whitespace. ``space`` splits only on single
    spaces, so tabs stay inside tokens and consecutive spaces produce empty tokens.
    """
    if tokenizer not in _TOKENIZERS:
        raise ValueError(
            f"tokenizer must be one of {tuple(_TOKENIZERS)}, not {tokenizer!r}"
        )
    other_cols = [name for name in rows.columns if name != column]
    return rows.select(
        *other_cols, F.explode(_TOKENIZERS[tokenizer](column)).alias("word")
    )


def word_count(
    rows: DataFrame, column: str = "line", tokenizer: Tokenizer = "whitespace"
) -> DataFrame:
    """Return ``(word, count)`` for every distinct token."""
    return explode_words(rows, column, tokenizer).groupBy("word").count()
