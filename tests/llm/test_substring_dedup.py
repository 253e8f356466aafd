import random
from collections import defaultdict
from itertools import groupby, pairwise

from sparkworks.llm import queries
from sparkworks.llm.substring_dedup import drop_repeated_passages
from tests.llm.support import (
    documents,
    generate_words,
    generate_text,
    get_shingles,
    get_expected_cluster_ids,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows


def get_expected_removed_positions(texts, min_words):
    """Return the word positions to remove per document by checking every window and paragraph."""
    removed = defaultdict(set)
    first_doc_ids = {}
    paragraphs = {}
    for doc_id, text in sorted(texts.items()):
        words, end = split_words(text), 0
        for start in range(len(words) - min_words + 1):
            if (
                first_doc_ids.setdefault(
                    tuple(words[start : start + min_words]), doc_id
                )
                < doc_id
            ):
                removed[doc_id].update(range(start, start + min_words))
        for paragraph in text.split("\n"):
            start = end
            end = end + len(split_words(paragraph))
            if end > start:
                paragraphs[doc_id, start, end] = get_shingles(paragraph, 5)
    cluster_ids = get_expected_cluster_ids(paragraphs)
    for (doc_id, start, end), (source_id, _, _) in cluster_ids.items():
        if source_id < doc_id and end - start >= min_words:
            removed[doc_id].update(range(start, end))
    for first, second in pairwise(paragraphs):
        (doc_id, start, _), (next_id, _, end) = first, second
        if doc_id == next_id:
            first_doc_id = first_doc_ids.setdefault(
                (cluster_ids[first], cluster_ids[second]), doc_id
            )
            if (
                first_doc_id < doc_id
                or cluster_ids[first][0] == cluster_ids[second][0] < doc_id
            ):
                removed[doc_id].update(range(start, end))
    for positions in removed.values():
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        ):
            if len(passage := [pos for _, pos in run]) < min_words:
                positions.difference_update(passage)
    return removed


def assert_matches_brute_force(result_df, texts, min_words):
    removed = get_expected_removed_positions(texts, min_words)
    rows = result_df.collect()
    assert removed and sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        positions = [pos for start, end, _ in row.removed for pos in range(start, end)]
        assert positions == sorted(removed[row.doc_id])
        assert row.removed_words == len(positions)
        assert all(span.source_id < row.doc_id for span in row.removed)
        words = enumerate(split_words(texts[row.doc_id]))
        assert split_words(row.text) == [
            word for pos, word in words if pos not in removed[row.doc_id]
        ]
        assert positions or row.text == texts[row.doc_id]


def test_query_matches_brute_force(spark, data_dir, sample_texts):
    result_df = queries.documents_without_repeated_passages(spark, data_dir)
    assert_matches_brute_force(result_df, sample_texts, 50)


def test_overlapping_and_high_frequency_passages_match_brute_force(spark):
    rng = random.Random(0)
    shared_words = generate_words(0, 600)
    texts = {}
    for doc_id in range(300):
        words = generate_words(doc_id + 1, rng.randrange(30))
        for _ in range(rng.randrange(3)):
            start = rng.randrange(600)
            insert_pos = rng.randrange(len(words) + 1)
            words[insert_pos:insert_pos] = shared_words[
                start : start + rng.randrange(8, 30)
            ]
        words += [] if doc_id % 3 else ["la", "di", "da"] * 5
        texts[doc_id] = "".join(word + rng.choice(" " * 20 + "\n\t") for word in words)
    assert_matches_brute_force(
        drop_repeated_passages(documents(spark, texts), 12), texts, 12
    )


def test_removes_near_duplicate_multiline_passages_and_keeps_isolated_lines(spark):
    heading = generate_text(0, 2)
    lines = [generate_words(seed, 13) for seed in range(1, 5)]
    # Changing the last word of a 13-word line puts it exactly at the similarity threshold.
    reworded = [" ".join([*line[:-1], "changed"]) for line in lines]
    ending = generate_text(5, 9)
    texts = {
        0: " ".join(lines[3]),
        1: "\n".join([heading, *map(" ".join, lines), ending, generate_text(6, 10)]),
        2: "\n".join(
            ["intro", reworded[0], "", heading, *reworded[1:3], ending, "outro"]
        ),
        3: "\n".join([*reworded[:3], generate_text(6, 10)]),
        4: "\n".join([*reworded[:2], "in between", *reworded[2:]]),
        5: "\n".join([*reworded[1:], ending, generate_text(6, 10)]),
    }
    expected = [(doc_id, texts[doc_id], 0, []) for doc_id in (0, 1, 3, 4)]
    expected += [(2, "intro\noutro", 50, [(1, 51, 1)]), (5, "", 58, [(0, 58, 1)])]
    assert_rows(drop_repeated_passages(documents(spark, texts)), expected)


def test_output_text_for_edge_case_rows(spark):
    passage = generate_text(1, 50)
    paragraph = generate_words(2, 90)
    long_text = generate_text(3, 100_000)
    reworded = " ".join([*paragraph[:45], "changed", *paragraph[46:]]).upper()
    unchanged = {
        -1: f"intro {passage} outro\n{' '.join(paragraph)}",
        2: f"only 49: {passage.partition(' ')[2]} {generate_text(5, 20)}",
        3: f"{generate_text(4, 60)}\n{generate_text(4, 60)}\n",
        4: "",
    }
    rows = [
        *unchanged.items(),
        (5, None),
        (6, f"{generate_text(6, 30)} é🌾  {passage}\n\nend"),
        (7, f"title\n{reworded}\nend\n"),
        (8, f" {passage} "),
        (8, f" {passage} "),
        (9, f"{long_text} {passage}"),
        (None, passage),
    ]
    expected = [
        (doc_id, text, 0, []) for doc_id, text in (*unchanged.items(), (5, ""))
    ] + [
        (6, f"{generate_text(6, 30)} é🌾\n\nend", 50, [(31, 81, -1)]),
        (7, "title\nend\n", 90, [(1, 91, -1)]),
        (8, "", 50, [(0, 50, -1)]),
        (9, long_text, 50, [(100_000, 100_050, -1)]),
    ]
    assert_rows(
        drop_repeated_passages(with_clashing_columns(documents(spark, rows))), expected
    )


def test_empty_input(spark):
    assert drop_repeated_passages(documents(spark, [])).count() == 0
