"""Helpers for building small inputs and comparing results."""

import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkworks.plans.sizing import MIN_SHARE_SETTING, small_table
from sparkworks.sources.lines import LINE_SCHEMA

# Spark settings that force small test inputs through the large-data code paths.
LARGE_DATA_CONF = {MIN_SHARE_SETTING: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"}
LINE_COLUMNS = pa.schema(
    {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line": pa.string(),
        "line_end": pa.string(),
        "landed_at": pa.timestamp("us", "UTC"),
    }
)


def line(text, file_name="a.txt", line_no=1, day=0, end="\n"):
    """Build a line table row with ``landed_at`` set to ``day`` days after 2024-01-01 UTC."""
    return (
        file_name,
        line_no,
        text,
        end,
        datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day),
    )


def make_line_rows(file_name, texts, day=0):
    return [
        line(text, file_name, line_no, day) for line_no, text in enumerate(texts, 1)
    ]


def create_lines_df(spark, rows):
    return small_table(spark, rows, LINE_SCHEMA)


def write_line_table(path, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(LINE_COLUMNS.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, LINE_COLUMNS), path)
    return str(path)


def write_folder(folder, files):
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def read_part_files(folder):
    """Return the lines of each part file, with files ordered by name."""
    parts = sorted(Path(folder).glob("part-*"))
    return [part.read_bytes().decode().split("\n")[:-1] for part in parts]


def read_output_lines(folder):
    return [text for part in read_part_files(folder) for text in part]


def split_words(text):
    return re.findall(r"[^ \t\r\n\f]+", text or "")


def collect_sorted_rows(df):
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows):
    """Sort rows using a null-safe key that ignores floating-point noise."""

    def sort_key(row):
        exact_values = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return repr(exact_values), [
            round(value, 9) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_rows(df, expected):
    actual, expected = collect_sorted_rows(df), sort_rows(map(tuple, expected))
    approx_expected = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in row
        )
        for row in expected
    ]
    assert actual == approx_expected


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(sql).to_arrow_table()
    spark_types = {
        "bool": "boolean",
        "int32": "int",
        "int64": "bigint",
        "date32[day]": "date",
    }
    expected_dtypes = [
        (f.name, spark_types.get(str(f.type), str(f.type))) for f in expected.schema
    ]
    assert df.dtypes == expected_dtypes
    assert_rows(df, [row.values() for row in expected.to_pylist()])


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df):
    """Return the column names of each shuffle exchange in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan()
    stack = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    shuffled_columns = []
    while stack:
        node = stack.pop()
        stack += (node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            shuffled_columns.append(list(node.schema().fieldNames()))
    return shuffled_columns


def count_shuffled_rows(df, *columns):
    """Execute ``df`` and count the rows written by shuffles that include all of ``columns``."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        stack += (node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange" and {*columns} <= {
            *node.schema().fieldNames()
        }:
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def get_largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
