"""Prevent the optimizer from duplicating the evaluation of expensive column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but each column is computed only once per row.

    Predicate pushdown inlines a projected expression into every filter that uses it, so a line
    would be split again for each check on its fields. Wrapping the columns in a generator prevents
    this, because the optimizer cannot inline generator output.
    """
    if not columns:
        return df
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *other_cols, F.inline(F.array(F.struct(*columns)))
    )
