"""Selection, projection, unnesting, union and sorting."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.functions import ColumnOrName, as_column
from sparkworks.functions.text import has_fields, packed_fields, trim
from sparkworks.plans.ordered_groups import OrderedGroups


def project(df: DataFrame, columns: Sequence[ColumnOrName]) -> DataFrame:
    """Select or reorder columns without deduplicating the result."""
    return df.select(*columns)


def select_project(
    df: DataFrame, predicate: Column, columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Filter rows by ``predicate`` and select ``columns``, without a shuffle."""
    return project(df.where(predicate), columns)


def filter_at_least(df: DataFrame, column: ColumnOrName, threshold: float) -> DataFrame:
    """Return the rows where ``column`` is at least ``threshold``."""
    return select_project(df, as_column(column) >= threshold, ["*"])


def drop_short_records(
    df: DataFrame, fields: ColumnOrName, min_fields: int
) -> DataFrame:
    """Keep only the rows whose ``fields`` array has at least ``min_fields`` fields."""
    return df.where(has_fields(fields, min_fields))


def explode_values(
    df: DataFrame, column: str, separator: str, output_col: str, trimmed: bool = False
) -> DataFrame:
    """Explode a delimited string into one row per non-empty value, in ``output_col``.

    Trimming happens after the split, so a whitespace-only value is kept as an empty string.
    """
    exploded = df.withColumn(output_col, F.explode(packed_fields(column, separator)))
    return exploded.withColumn(output_col, trim(output_col)) if trimmed else exploded


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tagged_union(
    dfs_by_tag: Mapping[str, DataFrame], tag_col: str = "tag"
) -> DataFrame:
    """Like :func:`union_all`, but add a column identifying each row's source DataFrame."""
    return union_all(
        *(df.withColumn(tag_col, F.lit(tag)) for tag, df in dfs_by_tag.items())
    )


def sort_by_key(
    df: DataFrame, keys: Sequence[ColumnOrName], as_text: bool = False
) -> DataFrame:
    """Sort globally with range partitioning, so output files read in name order are in key order.

    With ``as_text``, keys are compared bytewise as one comma-joined string, so ``10,0`` sorts
    before ``2,0``.
    """
    if as_text:
        return df.orderBy(
            F.concat_ws(",", *(as_column(key).cast("string") for key in keys))
        )
    return df.orderBy(*keys)


def secondary_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort by ``keys``, then by ``order_by``, which may be descending.

    Rows are range-partitioned on both, so a large key can span adjacent partitions.
    """
    return df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number by ascending ``order_by``, per key or globally without keys."""
    return OrderedGroups.of(df, keys, order_by).with_position(output_col).rows
