"""Split a stored table into batches to backfill an incremental table."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VALUES_PER_BATCH = 64


def split_by_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into contiguous ranges of ``column`` with similar numbers of distinct values.

    Each row belongs to exactly one batch, and nulls go to the first. A batch may be empty.
    """
    distinct_df = df.select(column).dropna().distinct()
    sample = (
        distinct_df.orderBy(F.xxhash64(column))
        .limit(_VALUES_PER_BATCH * num_batches)
        .collect()
    )
    values = sorted(value for (value,) in sample)
    split_points = [
        values[len(values) * i // num_batches] for i in range(1, num_batches) if values
    ]
    at_or_above = [
        F.isnotnull(column) & (F.col(column) >= point) for point in split_points
    ]
    bounds = [F.lit(True), *at_or_above, F.lit(False)]
    return [df.where(start & ~end) for start, end in pairwise(bounds)]
