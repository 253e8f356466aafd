"""Digests of formatted conversations, used to detect missing data and incorrect loss masks."""

import hashlib
from collections.abc import Iterable
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from sparkworks.llm.arrays import Batches, slice_batches
from sparkworks.llm.chat import parse_role_header_turns, unescape

_CONVERSATION_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string,"
    " loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)
_ROWS_PER_BATCH = 10_000


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse conversations rendered with ``ROLE_HEADER_FORMAT`` and compute their digests.

    ``turns_sha256`` covers the role, LF, text and LF of each turn. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text within the loss spans. Hashing is inherently
    sequential, so all parts of a conversation stream through a single task, one part at a time.
    """

    def digest_batches(batches: Batches) -> Batches:
        parts = (part for batch in slice_batches(batches) for part in batch.to_pylist())
        digests = (
            _digest_conversation(*group)
            for group in groupby(parts, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(list(rows))
            for rows in batched(digests, _ROWS_PER_BATCH)
        )

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(digest_batches, _CONVERSATION_DIGEST_SCHEMA)


def _digest_conversation(conv_id: int, parts: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_role_header_turns(part["text"]):
            turns_hasher.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["text"][span["start"] : span["end"]])
            loss_hasher.update(text.encode())
            loss_chars += len(text)
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hasher.hexdigest(),
        "formatted_chars": formatted_chars,
    }
