"""Tests for the text file readers. The undecodable bytes are synthetic."""

import bz2
import gzip
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sparkworks import filesystem
from sparkworks.jobs.landing import land_text, load_text_folder
from sparkworks.sources.batches import split_by_range
from sparkworks.sources.lines import read_corpus, read_lines, read_relations
from tests.support import (
    assert_rows,
    line,
    create_lines_df,
    collect_sorted_rows,
    write_folder,
    write_line_table,
)

LINE_POSITION_COLUMNS = [
    "file_name",
    "line_no",
    "line",
    "line_end",
    "byte_offset",
    "byte_length",
]
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
EDGE_CASE_FILES = {
    "a b+c%20é.txt": "to be  or\r\ncafé to\n\n".encode(),
    "no_last_newline": b"one\ntwo",
    "lone_cr": b"one\rtwo\r\r\nthree\r",
    "undecodable": b"ok\n\xff\xfe bad\nafter\n",
    "undecodable_with_cr": b"\xff\xe2\rok\n\xff\xf0\r\nafter\n",
    "marked": BYTE_ORDER_MARK + b"first\nsecond\n",
    "marked_and_open": BYTE_ORDER_MARK + b"first\nsecond",
    "empty": b"",
}


def iter_lines_with_offsets(files):
    for name, content in files.items():
        body = content.removeprefix(BYTE_ORDER_MARK)
        offset = len(content) - len(body)
        for line_no, raw_line in enumerate(body.splitlines(keepends=True), 1):
            text = raw_line.rstrip(b"\r\n")
            decoded = None if b"\xff" in text else text.decode()
            yield name, line_no, decoded, raw_line[
                len(text) :
            ].decode() or None, offset, len(raw_line)
            offset += len(raw_line)


def test_line_numbers_endings_and_offsets_are_exact(spark, tmp_path, any_size):
    lines_df = read_lines(spark, write_folder(tmp_path, EDGE_CASE_FILES), numbered=True)
    assert_rows(
        lines_df.select(LINE_POSITION_COLUMNS), iter_lines_with_offsets(EDGE_CASE_FILES)
    )


def test_unnumbered_read_returns_same_lines(spark, tmp_path):
    lines_df = read_lines(spark, write_folder(tmp_path, EDGE_CASE_FILES))
    expected = [
        (name, text) for name, _, text, *_ in iter_lines_with_offsets(EDGE_CASE_FILES)
    ]
    assert_rows(lines_df.select("file_name", "line"), expected)


def test_lines_are_numbered_in_order_across_input_splits(
    spark, tmp_path, configure, as_if_huge
):
    rng = random.Random(1)
    content = b"".join(
        b"x" * rng.randrange(30) + rng.choice([b"\n", b"\r\n"]) for _ in range(900)
    )
    files = {
        "large": content,
        "marked_and_open": BYTE_ORDER_MARK + content + b"end",
        "small": b"a",
    }
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    configure("spark.sql.files.maxPartitionBytes", "1000")
    path = write_folder(tmp_path, files)
    assert read_lines(spark, path).rdd.getNumPartitions() > 10
    assert_rows(
        read_lines(spark, path, numbered=True).select(LINE_POSITION_COLUMNS),
        iter_lines_with_offsets(files),
    )


def test_compressed_file_offsets_refer_to_decompressed_text(spark, tmp_path):
    # On disk, the first file exceeds its uncompressed size by exactly the length of a byte order mark.
    texts = {"a": b"a" * 20 + b"\nb\n", **EDGE_CASE_FILES}
    codecs = {".gz": gzip, ".bz2": bz2}
    files = {
        name + suffix: (text, codecs[suffix])
        for name, text in texts.items()
        for suffix in codecs
    }
    compressed_files = {
        name: codec.compress(text) for name, (text, codec) in files.items()
    }
    lines_df = read_lines(
        spark, write_folder(tmp_path, compressed_files), numbered=True
    )
    assert_rows(
        lines_df.select(LINE_POSITION_COLUMNS),
        iter_lines_with_offsets({name: f[0] for name, f in files.items()}),
    )


@pytest.mark.parametrize("numbered", [False, True])
def test_files_are_read_recursively(spark, tmp_path, numbered):
    for index, subfolder in enumerate(["", "sub", "sub/deeper", "day=1"]):
        write_folder(
            tmp_path / "text" / subfolder, {f"{index}.txt": "x\n", "_SUCCESS": "note"}
        )
        write_line_table(
            tmp_path / "table" / subfolder / "000000_0", [line("x", f"{index}.txt")]
        )
    for source_type in ("text", "table"):
        lines_df = read_lines(spark, str(tmp_path / source_type), numbered)
        assert_rows(
            lines_df.select("file_name", "line"), [(f"{n}.txt", "x") for n in range(4)]
        )


def test_text_starting_with_parquet_magic_bytes_is_read_as_text(spark, tmp_path):
    assert (
        read_lines(spark, write_folder(tmp_path, {"a": "PAR1 and so on\n"})).count()
        == 1
    )


def test_numbered_read_rejects_duplicate_file_names(spark, tmp_path):
    write_folder(tmp_path / "day=1", {"trips": "a\n"})
    write_folder(tmp_path / "day=2", {"trips.gz": gzip.compress(b"b\n")})
    assert read_lines(spark, str(tmp_path)).count() == 2
    with pytest.raises(ValueError, match="several files called"):
        read_lines(spark, str(tmp_path), numbered=True)


def test_loading_folder_overwrites_existing_table(spark, tmp_path):
    input_path = write_folder(tmp_path / "in", {"top": "a\n"})
    table_path = str(tmp_path / "table")
    load_text_folder(spark, input_path, table_path)
    compressed_files = {
        f"{name}.gz": gzip.compress(text) for name, text in EDGE_CASE_FILES.items()
    }
    write_folder(tmp_path / "in" / "day=1", compressed_files)
    expected = [
        row[:5] for row in iter_lines_with_offsets({"top": b"a\n", **EDGE_CASE_FILES})
    ]
    assert_rows(
        load_text_folder(spark, input_path, table_path).select(
            LINE_POSITION_COLUMNS[:5]
        ),
        expected,
    )
    assert read_lines(spark, table_path, numbered=True).count() == len(expected)


@pytest.mark.parametrize(
    ("name", "problem"), [("b.gz", "FAILED_READ_FILE"), ("_b", "begin with")]
)
def test_load_fails_on_corrupt_or_hidden_files(
    spark, tmp_path, configure, name, problem
):
    configure("spark.sql.files.ignoreCorruptFiles", "true")
    input_path = write_folder(tmp_path / "in", {"a": "fine\n", name: "not gzip\n"})
    with pytest.raises(Exception, match=problem):
        load_text_folder(spark, input_path, str(tmp_path / "table"))
    assert not (tmp_path / "table").exists()


def test_large_unsplittable_file_is_repartitioned(spark, tmp_path):
    text = random.Random(0).randbytes(1_500_000).hex("\n", 30).encode()
    corpus_df = read_corpus(
        spark, write_folder(tmp_path, {"a b%20.gz": gzip.compress(text)})
    )
    assert corpus_df.count() == 50_000
    assert corpus_df.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism / 4


def test_landed_text_round_trips(spark, tmp_path):
    land_text(
        spark, write_folder(tmp_path / "in", EDGE_CASE_FILES), str(tmp_path / "table")
    )
    lines_df = read_lines(spark, str(tmp_path / "table"), numbered=True)
    assert_rows(
        lines_df.select(LINE_POSITION_COLUMNS[:4]),
        [row[:4] for row in iter_lines_with_offsets(EDGE_CASE_FILES)],
    )


def test_file_names_unsupported_by_jvm_encoding_are_rejected(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(filesystem, "_name_encoding", lambda _: "ANSI_X3.4-1968")
    assert read_lines(spark, write_folder(tmp_path, {"plain": "a\n"})).count() == 1
    with pytest.raises(ValueError, match="récit"):
        read_lines(spark, write_folder(tmp_path, {"récit": "b\n"}))


def test_partitioned_line_table_is_not_detected_as_text(spark, tmp_path):
    write_line_table(
        tmp_path / "table" / "year=1" / "day=2" / "a.parquet", [line("stored")]
    )
    assert_rows(
        read_lines(spark, str(tmp_path / "table")).select("line"), [("stored",)]
    )
    text_path = write_folder(tmp_path / "text", {"a=b": "plain\n"})
    assert_rows(read_lines(spark, text_path).select("line"), [("plain",)])


def test_relations_are_selected_by_file_name(spark, tmp_path):
    path = write_folder(tmp_path, {"left 1": "a\n", "left 2": "b\n", "right": "c\nd\n"})
    is_left = F.col("file_name").startswith("left ")
    relations = read_relations(
        spark, [path], {"left": is_left, "right": ~is_left}, numbered=["right"]
    )
    assert_rows(relations["left"].select("line"), [("a",), ("b",)])
    assert_rows(relations["right"].select("line_no", "line"), [(1, "c"), (2, "d")])


@pytest.mark.parametrize("numbered", [False, True])
def test_files_excluded_by_filter_are_not_opened(spark, tmp_path, numbered):
    path = write_folder(tmp_path, {"100% a+é": "wanted\n", "broken.gz": "not gzip"})
    lines_df = read_lines(spark, path, numbered, files=F.col("file_name") == "100% a+é")
    assert_rows(lines_df.select("line"), [("wanted",)])


def test_table_with_wrong_schema_is_rejected(spark, tmp_path):
    pq.write_table(
        pa.table({"file_name": ["a"], "text": ["x"]}), tmp_path / "t.parquet"
    )
    with pytest.raises(ValueError, match="not a line table"):
        read_lines(spark, str(tmp_path))


def test_numbered_read_rejects_table_without_line_numbers(spark, tmp_path):
    pq.write_table(
        pa.table({"file_name": ["a"], "line": ["x"]}), tmp_path / "t.parquet"
    )
    with pytest.raises(SparkRuntimeException, match="needs a line_no"):
        read_lines(spark, str(tmp_path / "t.parquet"), numbered=True).collect()


def test_batches_are_consecutive_and_cover_every_row(spark):
    lines_df = create_lines_df(
        spark, [line("x", line_no=day, day=day) for day in range(30)]
    )
    batches = split_by_range(lines_df, "landed_at", 3)
    line_numbers = [
        sorted(line_no for (line_no,) in collect_sorted_rows(batch.select("line_no")))
        for batch in batches
    ]
    assert line_numbers == [list(range(start, start + 10)) for start in (0, 10, 20)]
