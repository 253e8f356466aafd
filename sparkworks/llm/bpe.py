"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Texts are split into pre-tokens, and each distinct pre-token in a batch slice goes through a
two-tier lookup. A minimal perfect hash resolves those already in the vocabulary. The rest are
merged pairwise, lowest rank first, using a heap over a linked list of their bytes, which takes
O(n log n) time for a pre-token of length n. No shuffle is needed, and only the vocabulary lookup
tables are shipped to executors.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.arrays import (
    Batches,
    RaggedArray,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
)
from sparkworks.llm.merges import BpeMerger
from sparkworks.llm.perfect_hash import PerfectHash
from sparkworks.llm.tables import select_id_and_text
from sparkworks.llm.vocabulary import SPLIT_PATTERN

_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_IDS_PER_BATCH = 1_000_000
_MAX_SLICE_BYTES = 2 << 20


def encode(
    docs: DataFrame, vocabulary: Sequence[bytes], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenise every row into ``(doc_id, token_ids)``, including rows with duplicate or null ids.

    Each match of ``pattern`` is encoded independently. Special tokens are not recognised and are
    encoded as ordinary text. Null or empty text produces no tokens. Letter and digit classes depend
    on the Unicode version of the ``regex`` package, so pin it to keep token ids stable.
    """
    return select_id_and_text(docs).mapInArrow(
        Encoder(vocabulary, pattern).encode_batches, _ENCODED_SCHEMA
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Sequence[bytes], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenise like :func:`encode`, adding serialised ids (``id_bytes``) and ``decoded`` bytes.

    Ids are serialised as little-endian 32-bit integers, as in token files. A separate
    :func:`decode` call would give the same result but require a second Python worker per core.
    """
    encoder = Encoder(vocabulary, pattern)
    tokens = pa.array(vocabulary, pa.binary())

    def round_trip_batches(batches: Batches) -> Batches:
        for batch in encoder.encode_batches(batches):
            id_bytes = [
                ids.values.to_numpy().astype("<u4").tobytes()
                for ids in batch["token_ids"]
            ]
            batch = batch.append_column("id_bytes", pa.array(id_bytes, pa.binary()))
            yield batch.append_column(
                "decoded", _decode_token_ids(batch["token_ids"], tokens)
            )

    schema = f"{_ENCODED_SCHEMA}, id_bytes binary, decoded binary"
    return select_id_and_text(docs).mapInArrow(round_trip_batches, schema)


def decode(token_ids: Column | str, vocabulary: Sequence[bytes]) -> Column:
    """Decode a column of token id arrays to bytes, preserving nulls. An unknown id fails the job."""
    tokens = pa.array(vocabulary, pa.binary())

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        chunk_size = max(
            1, _IDS_PER_BATCH * len(id_lists) // max(1, len(id_lists.values))
        )
        chunks = (
            id_lists.slice(start, chunk_size)
            for start in range(0, len(id_lists) or 1, chunk_size)
        )
        return pa.concat_arrays([_decode_token_ids(chunk, tokens) for chunk in chunks])

    return decode_udf(token_ids)


class Encoder:
    """BPE encoder that looks up whole tokens first and falls back to pairwise merging."""

    def __init__(self, vocabulary: Sequence[bytes], pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._whole_tokens = PerfectHash(vocabulary)
        self._merger = BpeMerger(vocabulary)

    def encode_batches(self, batches: Batches) -> Batches:
        """Encode ``(doc_id, text)`` batches as ``(doc_id, token_ids)``. Text must be non-null."""
        for batch in slice_batches(batches, max_bytes=_MAX_SLICE_BYTES):
            token_ids = self.encode(batch["text"].to_pylist()).to_arrow()
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})

    def encode(self, texts: Sequence[str]) -> RaggedArray:
        """Return the token ids for each text."""
        pre_tokens = list(map(self._pattern.findall, texts))
        dict_encoded = pa.array(
            list(chain.from_iterable(pre_tokens)), pa.binary()
        ).dictionary_encode()
        ids_per_pre_token = self._look_up(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        text_offsets = lengths_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        return RaggedArray(
            ids_per_pre_token.values, ids_per_pre_token.offsets[text_offsets]
        )

    def _look_up(self, pre_tokens: pa.Array) -> RaggedArray:
        ranks = self._whole_tokens.find(pre_tokens)
        miss_indices = np.flatnonzero(ranks < 0)
        merged = self._merger.merge(pre_tokens.take(miss_indices))
        lengths = np.ones(len(ranks), dtype=np.int64)
        lengths[miss_indices] = merged.lengths
        ids = np.repeat(ranks, lengths)
        offsets = lengths_to_offsets(lengths)
        ids[concat_ranges(offsets[miss_indices], merged.lengths)] = merged.values
        return RaggedArray(ids, offsets)


def _decode_token_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    token_bytes = pa.ListArray.from_arrays(
        offsets, tokens.take(id_lists.flatten()), mask=id_lists.is_null()
    )
    return pc.binary_join(token_bytes, b"")
