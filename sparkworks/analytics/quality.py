"""Data quality reports that validate input files against their record layouts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.relational import tagged_union, union_all
from sparkworks.sources.delimited import TOO_SHORT, Layout


def find_rejected_lines(
    inputs: Mapping[str, DataFrame], layouts: Mapping[str, Layout]
) -> DataFrame:
    """Return ``(file_name, line_no, line, status, table_name)`` for lines that fail validation."""
    malformed = {name: layouts[name].rejects(lines) for name, lines in inputs.items()}
    return tagged_union(malformed, "table_name")


def build_validation_report(
    inputs: Mapping[str, DataFrame], rejects: DataFrame
) -> DataFrame:
    """Return ``(table_name, file_name, lines, valid, too_short, bad_value)`` per file.

    Given the materialized output of :func:`find_rejected_lines`, this reads only the ``file_name``
    column of the inputs.
    """
    file_names = {name: lines.select("file_name") for name, lines in inputs.items()}
    counts = (
        union_all(tagged_union(file_names, "table_name"), rejects)
        .groupBy("table_name", "file_name")
        .agg(
            F.count_if(F.isnull("status")).alias("lines"),
            F.count_if(F.col("status") == TOO_SHORT).alias("too_short"),
            F.count_if(F.col("status") != TOO_SHORT).alias("bad_value"),
        )
    )
    valid_count = F.expr("lines - too_short - bad_value AS valid")
    return counts.select(
        "table_name", "file_name", "lines", valid_count, "too_short", "bad_value"
    )
