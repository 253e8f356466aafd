"""Shared DataFrame helpers for deduplication by id, materialisation and skewed joins."""

import math
from dataclasses import dataclass
from typing import Any, Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from sparkworks.plans.sizing import max_shares, shuffle_width
from sparkworks.plans.staging import keep_with_totals, stage

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keys with fewer rows than this are not worth salting.
_MIN_HOT_KEY_ROWS = 64
# A task's hash table cannot spill, so use a sort-merge join above this many rows per task.
_MAX_HASH_JOIN_ROWS = 1_000_000


def store(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared staging directory and read them back.

    This truncates the lineage, so Spark can delete upstream shuffle files without waiting for
    garbage collection. A multi-step job then keeps only one step's shuffle files on disk.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def store_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """:func:`store` the rows and compute an aggregate metric (0 if null) in the same pass."""
    stored, metrics = keep_with_totals(rows, store, total=metric)
    return stored, metrics["total"] or 0


def split_in_half(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into two halves by the hash of ``doc_id``.

    A step that shuffles roughly the whole corpus needs half the disk space if the halves are
    processed and materialised sequentially, at the cost of a second scan.
    """
    in_first_half = F.xxhash64("doc_id") < 0
    return docs.where(in_first_half), docs.where(~in_first_half)


def deduplicate_by_id(
    rows: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null id, preserving all columns.

    Among duplicates, keep the maximum row ordered by ``content_col`` and then by the other scalar
    columns. Only the ids are shuffled when there are no duplicates.
    """
    valid_rows = rows.where(F.isnotnull(id_col))
    if not valid_rows.groupBy(id_col).count().where("count > 1").count():
        return valid_rows
    renamed = valid_rows.toDF(*(f"_{i}" for i in range(len(rows.columns))))
    scalar_cols = [
        field.name for field in renamed.schema if isinstance(field.dataType, AtomicType)
    ]
    sort_key = F.struct(
        renamed[rows.columns.index(content_col)].alias("content"), *scalar_cols
    )
    max_row = F.max_by(F.struct("*"), sort_key).alias("row")
    deduplicated = renamed.groupBy(renamed[rows.columns.index(id_col)]).agg(max_row)
    return deduplicated.select("row.*").toDF(*rows.columns)


def select_id_and_text(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id`` as bigint, ``text`` with nulls as empty strings, and ``extra_cols``."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("bigint"), text, *extra_cols)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    excluded = store(excluded.select("doc_id"))
    return docs.join(excluded, docs["doc_id"] == excluded["doc_id"], "left_anti")


@dataclass(frozen=True)
class SkewAwareAggregate:
    """A narrow, materialised aggregate that handles key skew when joined back to its source rows.

    The first column is the join key, and the ``members`` column is the row count per key.
    """

    rows: DataFrame
    keys: int
    members: int
    most_members: int

    @classmethod
    def of(cls, aggregate: DataFrame) -> Self:
        """Materialise an aggregate and collect its key statistics in the same pass."""
        rows, metrics = keep_with_totals(
            aggregate,
            store,
            keys=F.count("*"),
            all=F.sum("members"),
            most=F.max("members"),
        )
        return cls(rows, metrics["keys"], metrics["all"] or 0, metrics["most"] or 0)

    def join(
        self, rows: DataFrame, spread_by: str, how: Literal["inner", "left"] = "inner"
    ) -> DataFrame:
        """Join the aggregate back to its source rows, salting hot keys.

        Keys with more rows than fit in one salt bucket are salted by the hash of ``spread_by``.
        Fewer than ``max_shares`` keys can be that large, which bounds the broadcast size.
        """
        spark = rows.sparkSession
        join_key = self.rows.columns[0]
        can_hash_join = self.keys <= _MAX_HASH_JOIN_ROWS * shuffle_width(spark)
        strategy = "shuffle_hash" if can_hash_join else "merge"
        bucket_size = max(
            _MIN_HOT_KEY_ROWS, math.ceil(self.members / max_shares(spark))
        )
        if self.most_members <= bucket_size:
            return rows.join(self.rows.hint(strategy), join_key, how)

        n_buckets = F.ceil(F.col("members") / bucket_size)
        hot_keys = self.rows.select(join_key, n_buckets.alias("_pieces")).where(
            "_pieces > 1"
        )
        salt = F.pmod(F.xxhash64(spread_by), F.coalesce("_pieces", F.lit(1)))
        salted = rows.join(F.broadcast(hot_keys), join_key, "left").withColumn(
            "_piece", salt
        )
        replicated = self.rows.withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        return salted.join(replicated.hint(strategy), [join_key, "_piece"], how).drop(
            "_piece", "_pieces"
        )
