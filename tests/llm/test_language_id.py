import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from sparkworks.llm import queries
from sparkworks.llm.language_id import fit_language_models, identify_languages
from sparkworks.llm.segmentation import Lattice, Trie
from tests.llm.support import documents, with_clashing_columns
from tests.support import assert_rows

PIECES = [b"a", b"b", b"ab", b"bab", b"aaa", b"aa"]
WORDS = ["a", "abab", "b", "aaaaabababaaab", "bbbb", "aaa"]
GERMAN = "der schnelle Fuchs springt über den müden Hund und läuft durch den Wald"
ENGLISH = "the quick fox jumps over the tired dog and runs through the wood"


def iter_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


def test_forward_algorithm_sums_over_all_segmentations():
    models = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 3).T
    actual = Lattice(pa.array(WORDS), Trie.of(PIECES)).log_likelihoods(np.log(models))
    expected = [
        sum(models[path].prod(axis=0) for path in iter_segmentations(w.encode()))
        for w in WORDS
    ]
    assert np.allclose(actual, np.log(expected))


def test_expected_counts_are_weighted_by_segmentation_probability():
    model = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)))
    weights = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES))
    for word, weight in zip(WORDS, weights):
        paths = list(iter_segmentations(word.encode()))
        total_prob = sum(model[path].prod() for path in paths)
        for path in paths:
            for piece_id, count in Counter(path).items():
                expected[piece_id] += weight * count * model[path].prod() / total_prob
    actual = Lattice(pa.array(WORDS), Trie.of(PIECES)).expected_counts(
        np.log(model), weights
    )
    assert np.allclose(actual, expected)


def test_predicts_language_of_held_out_documents(spark, data_dir, sample_documents):
    labels = {row.doc_id: row.lang for row in sample_documents}
    results = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in results
    )
    assert all(0 <= row.score <= 1 for row in results)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in results if row.held_out]
        )
        >= 0.97
    )


def test_edge_case_rows(spark, vocabulary):
    train_rows = [(1, GERMAN, "de"), (1, ENGLISH, "en"), (None, ENGLISH, "twin")]
    train_rows += [(2, GERMAN, None), (3, None, "mute"), (4, "12 %", "mute")]
    models = fit_language_models(
        with_clashing_columns(documents(spark, train_rows)), vocabulary
    )
    assert models.languages == ["de", "en", "twin"]

    # The long text is German after an English prefix. Input labels must not affect predictions.
    long_text = f"{ENGLISH} " * 2000 + f"{GERMAN} " * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 🌾 ́"),
        (4, "DER MÜDE HUND!", "en"),
        (5, long_text),
    ]
    rows += [(6, "über-den-" * 500_000), (None, "the tired dog runs"), (2, "")]
    result_df = identify_languages(
        with_clashing_columns(documents(spark, rows)), models
    )
    expected = [(doc_id, "und", 0.0) for doc_id in (1, 2, 2, 3)]
    expected += [(4, "de", 1.0), (5, "de", 1.0), (6, "de", 1.0), (None, "en", 0.5)]
    assert_rows(
        result_df.selectExpr("doc_id", "lang_pred", "round(score, 3)"), expected
    )
    assert math.isclose(
        np.exp(models.log_probabilities.astype(float)).sum(), 3, rel_tol=1e-5
    )


def test_empty_training_set_and_empty_input(spark, vocabulary):
    models = fit_language_models(documents(spark, []), vocabulary)
    assert_rows(
        identify_languages(documents(spark, {1: ENGLISH}), models), [(1, "und", 0.0)]
    )
    assert identify_languages(documents(spark, []), models).count() == 0
