"""Top-k selection over a whole DataFrame or per group."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.functions import ColumnOrName

# Fetching this many extra rows is almost always enough to find k distinct ones.
_OVERFETCH_ROWS = 32


def top_k(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int = 3,
    distinct: bool = False,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, ranked from 1. The order should have no ties.

    Each task computes its local top rows, so the input is not shuffled. With ``distinct``,
    duplicate rows count once.
    """
    _check_k(k)
    if distinct:
        df = _distinct_top_candidates(df, order_by, k)
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank), "*"
    )


def sort_by_rank_desc(top_df: DataFrame, rank: str = "rank") -> DataFrame:
    """Sort the output of :func:`top_k` into a single partition, with rank 1 last."""
    return top_df.coalesce(1).sortWithinPartitions(F.desc(rank))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, ranked from 1.

    Spark applies the limit both before and after the shuffle, so even a very large group shuffles
    only ``k`` rows per input partition. When ``k`` exceeds the optimizer's threshold, an explicit
    window over each input partition achieves the same effect.
    """
    _check_k(k)

    def limit_per_group(input_df: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank, row_number).where(F.col(rank) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = df.withColumn("_partition", F.spark_partition_id())
        df = limit_per_group(df, *keys, "_partition").drop("_partition", rank)
    return limit_per_group(df, *keys)


def _distinct_top_candidates(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return deduplicated rows that include the top ``k``.

    Falls back to a shuffle only if the overfetched rows contain too many duplicates.
    """
    head = df.orderBy(*order_by).limit(k + _OVERFETCH_ROWS).toArrow()
    distinct_indices = {repr(row): index for index, row in enumerate(head.to_pylist())}
    if len(distinct_indices) < k and len(head) == k + _OVERFETCH_ROWS:
        return df.distinct()
    candidates = head.take(pa.array(distinct_indices.values(), pa.int64()))
    return df.sparkSession.createDataFrame(candidates, df.schema)


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
