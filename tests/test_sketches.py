"""Check that approximate queries stay within their error bounds relative to exact results."""

from collections import Counter, defaultdict

import pytest

from sparkworks.analytics.employees import PERCENTILES
from sparkworks.operators import sketches
from sparkworks.queries.corpus import approx_frequent_words, approx_vocabulary_size
from sparkworks.queries.employees import approx_salary_percentiles
from sparkworks.queries.tables import load_lines, load_records
from sparkworks.sources.lines import ARRIVAL_ORDER
from tests.support import split_words


def count_words_per_file(spark, data_dir):
    counts = defaultdict(Counter)
    for row in load_lines(spark, data_dir, "corpus_lines").collect():
        counts[row.file_name].update(split_words(row.line))
    return {
        file_name: word_counts
        for file_name, word_counts in counts.items()
        if word_counts
    }


def test_vocabulary_estimates(spark, tables):
    counts_by_file = count_words_per_file(spark, tables)
    exact_counts = {
        ("file", file_name): counts for file_name, counts in counts_by_file.items()
    }
    exact_counts["corpus", ""] = sum(counts_by_file.values(), Counter())
    actual = approx_vocabulary_size(spark, tables).collect()
    assert sorted((row.scope, row.file_name) for row in actual) == sorted(exact_counts)
    for scope, file_name, total, distinct in actual:
        assert total == exact_counts[scope, file_name].total()
        assert distinct == pytest.approx(
            len(exact_counts[scope, file_name]), rel=0.05, abs=2
        )


def test_distinct_estimates_of_large_overlapping_groups(spark):
    df = spark.range(600_000).selectExpr("id div 200000 AS key", "id % 300000 AS value")
    for row in sketches.approx_distinct_with_total(df, "key", "value").collect():
        assert row.distinct_values == pytest.approx(
            300_000 if row.is_total else 200_000, rel=0.05
        )


def test_frequent_words(spark, tables):
    exact_counts = sum(count_words_per_file(spark, tables).values(), Counter())
    total = exact_counts.total()
    actual = approx_frequent_words(spark, tables).collect()
    assert {row.word for row in actual} >= {
        word for word in exact_counts if exact_counts[word] >= 0.001 * total
    }
    for word, estimate, total_words in actual:
        assert total_words == total
        assert exact_counts[word] >= 0.0008 * total
        assert abs(estimate - exact_counts[word]) <= 0.0001 * total


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "if(id < 1000, -1, if(id < 1799, -2, if(id >= 700000, -3, id)))"
    df = spark.range(0, 1_000_000, 1, 2).selectExpr(f"{value_expr} AS value")
    actual = dict(sketches.approx_frequent_values(df, "value").drop("total").collect())
    assert actual == {
        -1: pytest.approx(1000, abs=100),
        -3: pytest.approx(300_000, abs=100),
    }


def test_salary_percentiles(spark, tables):
    employees_df = load_records(spark, tables, "employee_lines").orderBy(*ARRIVAL_ORDER)
    salaries_by_dept = defaultdict(list)
    for record in {row.emp_id: row for row in employees_df.collect()}.values():
        salaries_by_dept[record.dept_id].append(record.salary)

    actual = approx_salary_percentiles(spark, tables).collect()
    assert sorted(row.dept_id for row in actual) == sorted(salaries_by_dept)
    for row in actual:
        salaries = salaries_by_dept[row.dept_id]
        assert row.employees == len(salaries)
        for name, quantile in PERCENTILES.items():
            assert row[name] in salaries
            assert sum(salary < row[name] for salary in salaries) <= (
                quantile + 0.01
            ) * len(salaries)
            assert sum(salary <= row[name] for salary in salaries) >= (
                quantile - 0.01
            ) * len(salaries)


def test_quantiles_of_large_group_preserve_bigint_precision(spark):
    base = 10**17
    df = spark.range(500_000).selectExpr("0 AS key", f"{base} + 2 * id + 1 AS value")
    (row,) = sketches.approx_quantiles(df, ["key"], "value", PERCENTILES).collect()
    for name, quantile in PERCENTILES.items():
        assert row[name] % 2 == 1
        assert (row[name] - base) / 1_000_000 == pytest.approx(quantile, abs=0.01)
