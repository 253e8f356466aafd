"""Tests for word counts, offsets, the inverted index, search and topic clustering."""

import random

import pytest

from sparkworks.analytics.topics import UNASSIGNED, UNASSIGNED_NAME, cluster_by_topic
from sparkworks.functions import kernels
from sparkworks.operators import joins
from sparkworks.operators.index import (
    inverted_index,
    line_offsets,
    sort_with_byte_offsets,
    word_postings,
)
from sparkworks.operators.search import keyword_search, phrase_search
from sparkworks.operators.words import word_count
from sparkworks.plans.sizing import small_table
from sparkworks.plans.skew import balanced_join
from sparkworks.queries.corpus import file_topic_clusters
from sparkworks.queries.tables import load_lines
from tests.support import (
    assert_rows,
    make_line_rows,
    line,
    create_lines_df,
    get_shuffled_columns,
    split_words,
)


@pytest.fixture
def corpus(spark):
    rows = make_line_rows("a.txt", ["to be  or", "café to"]) + make_line_rows(
        "b.txt", [" be To ", ""]
    )
    return create_lines_df(spark, rows)


def test_only_space_tokenizer_emits_empty_tokens(corpus):
    counts = [("to", 2), ("be", 2), ("or", 1), ("café", 1), ("To", 1)]
    assert_rows(word_count(corpus), counts)
    assert_rows(word_count(corpus, tokenizer="space"), [*counts, ("", 3)])


def test_line_offsets_count_bytes(corpus):
    offsets_df = line_offsets(corpus).select("file_name", "byte_offset")
    assert_rows(offsets_df, [("a.txt", 0), ("a.txt", 10), ("b.txt", 0), ("b.txt", 8)])


@pytest.mark.parametrize(
    ("offsets", "be", "to"),
    [
        ("nominal", "a.txt: 3 b.txt: 0 ", "a.txt: 0 a.txt: 15 "),
        ("bytes", "a.txt: 3 b.txt: 1 ", "a.txt: 0 a.txt: 16 "),
    ],
)
def test_inverted_index_supports_nominal_and_byte_offsets(corpus, offsets, be, to):
    index = dict(inverted_index(corpus, offsets).select("word", "postings").collect())
    assert (index["be"], index["to"]) == (be, to)


def test_nominal_offsets_count_utf16_units_of_trimmed_words(spark):
    lines_df = create_lines_df(
        spark, make_line_rows("a", ["🌾 한글 \x0b \x01x\x0b end"])
    )
    expected = [("🌾", 0), ("한글", 3), ("", 6), ("x", 7), ("end", 9)]
    assert_rows(word_postings(lines_df).select("word", "offset"), expected)


def test_byte_offsets_point_to_words_in_source_files(spark, tables):
    lines_df = load_lines(spark, tables, "corpus_lines")
    rows = lines_df.orderBy("line_no").collect()
    file_bytes = {}
    for row in rows:
        text = (row.line or "") + (row.line_end or "")
        file_bytes[row.file_name] = file_bytes.get(row.file_name, b"") + text.encode()
    postings = word_postings(lines_df, "bytes").collect()
    assert len(set(postings)) == sum(len(split_words(row.line)) for row in rows)
    assert all(
        file_bytes[row.file_name].startswith(row.word.encode(), row.offset)
        for row in postings
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_blocks_concatenate_to_full_posting_lists(
    spark, as_if_huge, configure, monkeypatch, block_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    monkeypatch.setattr(kernels, "_ITEMS_AT_ONCE", 50)
    rng = random.Random(5)
    rows, postings_by_word = [], {}
    for file_name in ("a", "b 🌾", "é"):
        texts = [
            " ".join(rng.choices("aaaabcde", k=rng.randrange(1, 20)))
            for _ in range(120)
        ]
        rows += make_line_rows(file_name, texts)
        for position, word in enumerate(" ".join(texts).split()):
            postings_by_word.setdefault(word, []).append(
                f"{file_name}: {2 * position} "
            )
    rng.shuffle(rows)

    expected = [
        (word, start // block_size, len(block), "".join(block))
        for word, postings in postings_by_word.items()
        for start in range(0, len(postings), block_size)
        for block in [postings[start : start + block_size]]
    ]
    assert_rows(
        inverted_index(create_lines_df(spark, rows), block_size=block_size), expected
    )


def test_sort_with_byte_offsets_shuffles_line_text_once(spark, any_size):
    line_numbers = range(-3000, 30_000, 37)
    rows = [
        line("text", file_name, line_no)
        for file_name in ("a", "b")
        for line_no in line_numbers
    ]
    sorted_df = sort_with_byte_offsets(create_lines_df(spark, rows[::-1]))
    assert sum("line" in columns for columns in get_shuffled_columns(sorted_df)) == 1
    expected = [
        (file_name, 5 * i) for file_name in ("a", "b") for i in range(len(line_numbers))
    ]
    assert sorted_df.select("file_name", "byte_offset").collect() == expected


def test_phrase_and_keyword_search(spark, any_size):
    lines_df = create_lines_df(
        spark,
        make_line_rows("x", ["b", "a a \t a", "b a"]) + make_line_rows("y", ["a"]),
    )
    phrases = [(1, "a a"), (2, "a b"), (3, None), (4, " "), (5, " a  a")]
    phrases = small_table(spark, phrases, "phrase_id bigint, phrase string")
    assert_rows(phrase_search(lines_df, phrases), [(1, "x", 2, 2), (5, "x", 2, 2)])
    expected_ranking = [
        (1, 1, "x", 4),
        (1, 2, "y", 1),
        (2, 1, "x", 6),
        (5, 1, "x", 4),
        (5, 2, "y", 1),
    ]
    assert_rows(keyword_search(lines_df, phrases), expected_ranking)


def generate_topic_corpus(num_topics):
    """Generate rows for 30 synthetic files per topic, with 80% of words from a shared vocabulary."""
    rng = random.Random(2)
    common_words = [f"common{i}" for i in range(200)]
    rows = []
    for topic in range(num_topics):
        topic_words = [f"t{topic}w{i}" for i in range(25)]
        for i in range(30):
            words = rng.choices(common_words, k=80) + rng.choices(topic_words, k=20)
            rows += make_line_rows(f"t{topic}w-{i}", [" ".join(words)])
    return rows


@pytest.mark.parametrize(("count", "k"), [(3, 3), (3, None), (24, None), (40, None)])
def test_synthetic_topics_are_recovered_and_labelled(spark, count, k):
    actual = cluster_by_topic(
        create_lines_df(spark, generate_topic_corpus(count)), k
    ).collect()
    assert len(actual) == 30 * count
    assert {row.topic for row in actual} == set(range(count))
    for row in actual:
        topic_prefix = row.file_name.split("-")[0]
        assert row.topic_files == 30
        assert [word.rstrip("0123456789") for word in row.topic_words.split()] == [
            topic_prefix
        ] * 5


def test_joins_do_not_shuffle_file_word_table_when_broadcast_is_unavailable(
    spark, as_if_huge, monkeypatch
):
    shuffled_columns = []

    def spy_join(left_df, *args):
        shuffled_columns.append(set(left_df.columns))
        return balanced_join(left_df, *args)

    monkeypatch.setattr(joins, "balanced_join", spy_join)
    topics_df = cluster_by_topic(create_lines_df(spark, generate_topic_corpus(3)))
    assert shuffled_columns and not any(
        {"file_name", "word"} <= columns for columns in shuffled_columns
    )
    assert topics_df.sparkSession is spark
    prefixes_df = topics_df.selectExpr(
        "left(file_name, 3)", "left(topic_words, 3)", "topic_files"
    )
    assert_rows(
        prefixes_df, [(f"t{topic}w", f"t{topic}w", 30) for topic in range(3)] * 30
    )


def test_files_matching_no_topic_are_marked_unassigned(spark):
    generic_text = " ".join(f"common{i}" for i in range(100))
    rows = [
        *generate_topic_corpus(3),
        line("zzz yyy", "strange"),
        line(generic_text, "bland"),
    ]
    unassigned_df = cluster_by_topic(create_lines_df(spark, rows)).where(
        "topic_files <> 30"
    )
    assert_rows(
        unassigned_df,
        [
            (file_name, UNASSIGNED, UNASSIGNED_NAME, 2)
            for file_name in ("strange", "bland")
        ],
    )


def test_file_without_repeated_words_is_assigned_by_single_occurrence_words(spark):
    texts = {"sea": "wave wave tide tide gull", "farm": "hay hay barn barn goat"}
    rows = [
        line(text, f"{topic}-{i}") for topic, text in texts.items() for i in range(4)
    ]
    rows += [line("gull unheard", "sea-short"), line("goat", "farm-short")]
    actual = cluster_by_topic(create_lines_df(spark, rows)).collect()
    assert len(actual) == 10
    # The topics share no words, so words rank by document frequency in their topic's five files.
    assert {(row.file_name.split("-")[0], row.topic_words) for row in actual} == {
        ("sea", "gull tide wave unheard"),
        ("farm", "goat barn hay"),
    }


def test_every_file_with_words_gets_a_topic(spark, tables):
    rows = load_lines(spark, tables, "corpus_lines").collect()
    actual = file_topic_clusters(spark, tables).collect()
    expected = {row.file_name for row in rows if split_words(row.line)}
    assert sorted(row.file_name for row in actual) == sorted(expected)
    assert all(row.topic_words for row in actual)


def test_identical_files_share_one_topic(spark):
    lines_df = create_lines_df(spark, [line("same", "a"), line("same", "b")])
    assert_rows(cluster_by_topic(lines_df), [("a", 0, "same", 2), ("b", 0, "same", 2)])
