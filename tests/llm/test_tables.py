import subprocess
import sys
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from sparkworks.llm.arrays import slice_batches, build_shingle_sets
from sparkworks.llm.cells import sketch_texts
from sparkworks.llm.sketches import SetSketch, SimilarityConfig
from sparkworks.llm.tables import (
    SkewAwareAggregate,
    split_in_half,
    deduplicate_by_id,
    store,
)
from sparkworks.plans.staging import shared_folder
from tests.llm.support import documents, get_shingles, with_clashing_columns
from tests.support import assert_rows, get_largest_partition_share


def test_deduplicate_by_id_keeps_max_row_per_id(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", None),
        (1, None, "z"),
        (2, None),
        (2, None),
        (None, "c"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text", "lang"),
        [(1, "b", None), (2, None, None)],
    )


def test_split_in_half_is_balanced_and_preserves_rows(spark):
    ids = [None, 7, *range(1000)]
    first_df, second_df = split_in_half(
        documents(spark, [(doc_id,) for doc_id in ids]).select("doc_id")
    )
    assert_rows(first_df.union(second_df), [(doc_id,) for doc_id in ids])
    assert 450 < first_df.count() < 550


def test_store_writes_to_shared_folder_and_preserves_spark_conf(spark):
    store(spark.range(0))
    original_conf = spark.conf.getAll
    assert all(
        shared_folder(spark) in path for path in store(spark.range(3)).inputFiles()
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_distributes_hot_key_across_partitions(spark, configure, how):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(8000).selectExpr("id", "if(id < 4000, -1, id div 2) AS key")
    counts_df = skewed_df.groupBy("key").agg(F.count("*").alias("members"))
    joined_df = SkewAwareAggregate.of(counts_df).join(
        skewed_df, spread_by="id", how=how
    )
    assert_rows(joined_df.groupBy("members").count(), [(4000, 4000), (2, 4000)])
    assert get_largest_partition_share(joined_df) < 0.3


@given(
    st.lists(st.text("abAÉé \t\n\v\f\r\xa0", max_size=30), max_size=5),
    st.integers(1, 4),
)
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    hashed = [
        hashes.tolist()
        for hashes in build_shingle_sets(pa.array(texts, pa.string()), width).lists()
    ]
    expected = [get_shingles(text, width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    assert [len({*a} & {*b}) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_slice_batches_bounds_size_and_preserves_rows():
    texts = ["x" * size for size in (0, 5000, 10, 10, 700, 700, 0)]
    batches = [
        pa.record_batch({"text": pa.array(chunk, pa.string())}) for chunk in (texts, [])
    ]
    slices = [
        batch["text"].to_pylist() for batch in slice_batches(batches, max_bytes=1000)
    ]
    assert sum(slices, []) == texts
    assert all(sum(map(len, chunk[:-1])) < 1000 for chunk in slices)


def test_pickled_task_runs_without_sparkworks_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        partial(sketch_texts, SetSketch(), SimilarityConfig())
    )
    script = (
        "import pickle, sys, pyarrow; sys.modules['sparkworks'] = None\n"
        "rows = pyarrow.record_batch({'id': [1], 'text': ['a b c d e f']})\n"
        "print(next(pickle.load(sys.stdin.buffer)([rows]))['size'][0])"
    )
    assert subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path
    ) == (b"2\n")
