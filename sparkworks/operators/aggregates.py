"""Grouped counts, sums and averages. All use map-side partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.functions import ColumnOrName
from sparkworks.functions.arithmetic import decimal_sort_key
from sparkworks.functions.dates import weekday_label
from sparkworks.operators.ranking import top_k
from sparkworks.operators.relational import explode_values


def sum_by(
    rows: DataFrame, keys: Sequence[ColumnOrName], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per key, preserving the measure's column name."""
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def count_by_value(
    rows: DataFrame,
    column: str,
    separator: str,
    value_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Count occurrences of each value in a delimited column, including duplicates within a row."""
    return (
        explode_values(rows, column, separator, value_col)
        .groupBy(*within, value_col)
        .count()
    )


def avg_by_value(
    rows: DataFrame, column: str, separator: str, value_col: str, measure: str
) -> DataFrame:
    """Compute ``listings`` and ``avg_<measure>`` per trimmed value of a delimited column.

    A row's measure counts in full towards each of its values.
    """
    return (
        explode_values(rows, column, separator, value_col, trimmed=True)
        .groupBy(value_col)
        .agg(F.count(measure).alias("listings"), F.avg(measure).alias(f"avg_{measure}"))
    )


def top_k_by_avg(
    rows: DataFrame,
    column: str,
    separator: str,
    value_col: str,
    measure: str,
    k: int = 2,
) -> DataFrame:
    """Return the ``k`` list values with the highest average, breaking ties by ascending value."""
    averages = avg_by_value(rows, column, separator, value_col, measure).drop(
        "listings"
    )
    return top_k(averages, [decimal_sort_key(f"avg_{measure}").desc(), value_col], k)


def weekday_totals(
    rows: DataFrame, key: str, date_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per key and weekday, with the weekday label in the ``day`` column."""
    totals = sum_by(rows, [key, F.weekday(date_col).alias("day")], measures)
    return totals.withColumn("day", weekday_label("day"))
