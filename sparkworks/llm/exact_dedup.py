"""Exact deduplication using Grace hash partitioning.

Records are spilled to shared storage and partitioned into buckets by a hash of their text. A bucket
that fits the memory budget is deduplicated with an open-addressing hash table that compares full
texts, so hash collisions never cause false matches. An oversized bucket is deduplicated in chunks,
spilled again and repartitioned with a new hash seed until it fits. Partial deduplication precedes
every spill, so a text with millions of copies passes only one record per chunk to the next level,
and no single task has to hold all of its copies.
"""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.arrays import Batches, hash_strings
from sparkworks.llm.tables import (
    select_id_and_text,
    deduplicate_by_id,
    store,
    store_with_metric,
    exclude_documents,
)
from sparkworks.operators.joins import join_unique
from sparkworks.plans.sizing import max_shares, measure
from sparkworks.plans.staging import release_stage

_DEDUP_SCHEMA = "doc_id bigint, keep_id bigint, group_size bigint, text string"
# Memory used per record in the hash table, excluding its text.
_RECORD_OVERHEAD_BYTES = 64


def find_exact_duplicates(docs: DataFrame, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` for every document.

    Texts match only if they are identical, with null treated as empty. The document with the
    largest id in each duplicate group is kept. Rows with a null id are dropped, and rows that share
    an id count once. A task holds about ``bucket_bytes`` of text at a time, or two texts if they
    are larger.
    """
    if bucket_bytes < 1:
        raise ValueError(f"bucket_bytes must be positive, not {bucket_bytes}")
    records = select_id_and_text(
        deduplicate_by_id(docs), F.lit(1).cast("bigint").alias("group_size")
    )
    groups = _resolve(
        records.mapInArrow(_deduplicate_batches, _DEDUP_SCHEMA), bucket_bytes, depth=0
    )
    return groups.withColumn("kept", F.col("doc_id") == F.col("keep_id"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that :func:`find_exact_duplicates` keeps, with all their columns."""
    return exclude_documents(docs, find_exact_duplicates(docs).where("NOT kept"))


def _resolve(collapsed: DataFrame, bucket_bytes: int, depth: int) -> DataFrame:
    """Return the final ``(doc_id, keep_id, group_size)`` for partially deduplicated records."""
    record_bytes = F.octet_length("text").cast("bigint") + _RECORD_OVERHEAD_BYTES
    spilled, total_bytes = store_with_metric(
        collapsed.withColumns(
            {"hash": F.xxhash64(F.lit(depth), "text"), "bytes": record_bytes}
        ),
        F.sum("bytes"),
    )
    num_buckets = max(
        math.ceil(2 * total_bytes / bucket_bytes), max_shares(spilled.sparkSession)
    )
    survivors = spilled.where("doc_id = keep_id").withColumn(
        "bucket", F.pmod("hash", num_buckets)
    )

    # Allow for two of the bucket's largest texts, so that a chunk of duplicates always shrinks.
    chunk_bytes = F.greatest(F.lit(bucket_bytes), 2 * F.max("bytes"))
    chunk_counts = survivors.groupBy("bucket").agg(
        F.ceil(F.sum("bytes") / chunk_bytes).alias("pieces")
    )
    oversized_buckets = measure(chunk_counts.where("pieces > 1"))
    if oversized_buckets.count:
        survivors = join_unique(survivors, oversized_buckets, "bucket")
        chunk_id = F.pmod(F.xxhash64(F.lit(depth), "doc_id"), "pieces").alias("piece")
        deduplicated_chunks = _deduplicate_groups(
            survivors.where("pieces > 1"), ["bucket", chunk_id], keep_text=True
        )
        deduplicated = _deduplicate_buckets(survivors.where("pieces IS NULL"))
        deduplicated = deduplicated.union(
            _resolve(deduplicated_chunks, bucket_bytes, depth + 1)
        )
    else:
        deduplicated = _deduplicate_buckets(survivors)

    members = spilled.selectExpr("doc_id", "keep_id AS survivor")
    groups = deduplicated.withColumnRenamed("doc_id", "survivor")
    resolved = store(members.join(groups, "survivor").drop("survivor"))
    release_stage(spilled)
    return resolved


def _deduplicate_buckets(survivors: DataFrame) -> DataFrame:
    return _deduplicate_groups(survivors, ["bucket"], keep_text=False).drop("text")


def _deduplicate_groups(
    records: DataFrame, keys: list[str | Column], keep_text: bool
) -> DataFrame:
    def deduplicate_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_deduplicate_batch(pa.concat_batches(group.to_batches()), keep_text)]
        )

    projected = records.select("doc_id", "text", "group_size", *keys)
    return projected.groupBy(*projected.columns[3:]).applyInArrow(
        deduplicate_group, _DEDUP_SCHEMA
    )


def _deduplicate_batches(batches: Batches) -> Batches:
    return (_deduplicate_batch(batch, keep_text=True) for batch in batches)


def _deduplicate_batch(batch: pa.RecordBatch, keep_text: bool) -> pa.RecordBatch:
    """Annotate each record with the largest id and total size of its duplicate group.

    Only the record with that id retains its text, and only if ``keep_text`` is set.
    """
    first_indices = find_first_occurrences(batch["text"])
    ids = batch["doc_id"].to_pylist()
    sizes = batch["group_size"].to_pylist()
    for index, first_index in enumerate(first_indices):
        if first_index != index:
            ids[first_index] = max(ids[first_index], ids[index])
            sizes[first_index] += sizes[index]

    first_indices = pa.array(first_indices, pa.int64())
    keep_ids, group_sizes = (
        pa.array(column, pa.int64()).take(first_indices) for column in (ids, sizes)
    )
    texts = pa.nulls(len(batch), batch["text"].type)
    if keep_text:
        texts = pc.if_else(pc.equal(batch["doc_id"], keep_ids), batch["text"], texts)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "keep_id": keep_ids,
            "group_size": group_sizes,
            "text": texts,
        }
    )


def find_first_occurrences(texts: pa.Array) -> list[int]:
    """Return the index of each text's first occurrence, using linear probing at load factor 0.5."""
    hashes = hash_strings(texts).tolist()
    slots: list[int | None] = [None] * (2 * len(hashes))
    first_indices = []
    for index, text_hash in enumerate(hashes):
        slot = text_hash % len(slots)
        while (stored_index := slots[slot]) is not None:
            if (
                hashes[stored_index] == text_hash
                and texts[stored_index] == texts[index]
            ):
                break
            slot = (slot + 1) % len(slots)
        else:
            slots[slot] = stored_index = index
        first_indices.append(stored_index)
    return first_indices
