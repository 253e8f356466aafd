import math
import random
from collections import Counter, defaultdict

import pytest

from sparkworks.llm import kneser_ney, ngram_counts, queries
from sparkworks.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    fit_kneser_ney,
    compute_perplexities,
)
from sparkworks.llm.quality import score_quality, get_trusted_ids
from sparkworks.plans.sizing import small_table
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_words,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows

START = "<start> "
END = "<end> "
UNSEEN = "<unseen> "
VOCABULARY_SIZE = 1000


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order, prune=False):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in self.grams(split_words(text))
        )
        suffix_counts = Counter(
            ngram[i:] for ngram in counts.elements() for i in range(order - 1)
        )
        self.pruned = {
            ngram for ngram, count in suffix_counts.items() if prune and count == 1
        }
        for n in range(order, 0, -1):
            for (*context, word), count in counts.items():
                self.followers[tuple(context)][word] = count
            self.discounts[n] = self.estimate_discounts(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate_discounts(count_of_counts):
        if not all(count_of_counts[count] for count in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        discounts = [
            c - (c + 1) * y * count_of_counts[c + 1] / count_of_counts[c]
            for c in (1, 2, 3)
        ]
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def grams(self, words):
        padded = [START] * (self.order - 1) + words + [END]
        return [tuple(padded[i : i + self.order]) for i in range(len(words) + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / VOCABULARY_SIZE
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        word_discounts = {
            w: self.discounts[len(ngram)][min(c, 3) - 1] for w, c in counts.items()
        }
        word_discounts |= {w: 1 for w in counts if (*ngram[:-1], w) in self.pruned}
        discounted_count = counts.get(ngram[-1], 0) - word_discounts.get(ngram[-1], 0)
        return (
            discounted_count + sum(word_discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        words = split_words(text)
        words = [
            UNSEEN if i > 1 and words[i - 2 : i] == [w, w] else w
            for i, w in enumerate(words)
        ]
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(words)]
        return math.exp(-sum(log_probs) / len(log_probs))


def generate_zipf_text(rng, length, prefix="w", words=400):
    ranks = range(1, words + 1)
    return " ".join(
        f"{prefix}{r}" for r in rng.choices(ranks, [r**-1.2 for r in ranks], k=length)
    )


@pytest.mark.parametrize("prune", [False, True])
def test_reference_model_probabilities_sum_to_one(prune):
    rng = random.Random(0)
    model = ReferenceKneserNeyModel(
        [generate_zipf_text(rng, 60) for _ in range(40)], 3, prune
    )
    words = [END, *(f"w{rank}" for rank in range(1, VOCABULARY_SIZE))]
    assert FALLBACK_DISCOUNTS not in model.discounts.values()
    for context in [(START, START), ("w1", "w2"), (UNSEEN, "w1")]:
        assert sum(
            model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "prune"), [(1, False), (3, False), (3, True)])
def test_sharded_join_perplexities_match_reference_model(
    spark, monkeypatch, order, prune
):
    monkeypatch.setattr(ngram_counts, "_TEXT_BYTES_PER_SHARD", 1000)
    monkeypatch.setattr(kneser_ney, "_KEYS_PER_SHARD", 100)
    monkeypatch.setattr(kneser_ney, "_DOCUMENTS_PER_COPY", 1)
    rng = random.Random(1)
    train_texts = {
        "big": [generate_zipf_text(rng, 60) for _ in range(40)],
        None: ["w1 w2 w1", "w2"],
    }
    train_rows = [
        (0, text, lang)
        for lang, texts in train_texts.items()
        for text in [*texts, None, " "]
    ]
    model = fit_kneser_ney(documents(spark, train_rows), order, VOCABULARY_SIZE, prune)
    assert model.layout.shard_bits > 1

    texts = [generate_zipf_text(rng, rng.randrange(1, 40)) for _ in range(80)] + [
        "w1 " * 9,
        "never seen",
    ]
    eval_rows = [
        (i, text, None if i % 5 == 0 else "big") for i, text in enumerate(texts, -3)
    ]
    reference_models = {
        lang: ReferenceKneserNeyModel(texts, order, prune)
        for lang, texts in train_texts.items()
    }
    results = {
        row.doc_id: row
        for row in compute_perplexities(documents(spark, eval_rows), model).collect()
    }
    for doc_id, text, lang in eval_rows:
        assert results[doc_id].n_tokens == len(split_words(text)) + 1
        assert results[doc_id].perplexity == pytest.approx(
            reference_models[lang].perplexity(text), rel=1e-6
        )


def test_query_rejects_low_quality_and_keeps_clean_documents(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    results = (
        queries.document_quality(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in results)
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]


def test_edge_case_rows_and_held_out_text(spark):
    rng = random.Random(2)
    clean_rows = [
        (i, generate_zipf_text(rng, rng.randrange(3, 200)), "a") for i in range(150)
    ]
    clean_rows += [
        (150, generate_zipf_text(rng, 150_000), "a"),
        (151, "no model", "b"),
        (152, "no model", None),
    ]
    noisy_texts = [
        generate_zipf_text(rng, 80).upper(),
        "w1 " * 80,
        generate_zipf_text(rng, 80, "###"),
        None,
        "",
        " \n",
    ]
    rows = [
        *clean_rows,
        *((i, text, "a") for i, text in enumerate(noisy_texts, 200)),
        clean_rows[9],
        (None, "w1"),
    ]
    labels = [(i, 1, None) for i in range(60)]
    labels += [(0, 1, 0), (151, 1, 1), (152, None, 0), (999, 1, 0)]
    trusted_df = get_trusted_ids(
        small_table(spark, labels, "doc_id bigint, quality int, toxic int")
    )

    docs_df = with_clashing_columns(documents(spark, rows))
    results = score_quality(docs_df, trusted_df).collect()
    assert sorted(row.doc_id for row in results if row.kept) == list(range(153))
    assert sorted(row.doc_id for row in results if not row.kept) == list(
        range(200, 206)
    )
    assert {row.doc_id for row in results if row.perplexity is None} == {
        151,
        152,
        203,
        204,
        205,
    }
    assert sorted(row.doc_id for row in results if row.trained) == list(range(60))


def test_quantile_threshold_is_computed_per_language(spark):
    rng = random.Random(3)
    rows = [
        (i, generate_zipf_text(rng, 20, words=[30, 3000][i % 2]), "ab"[i % 2])
        for i in range(100)
    ]
    trusted_df = spark.range(20).toDF("doc_id")
    result_df = score_quality(
        documents(spark, rows), trusted_df, quantile=0.75, slack=1, word_spread=0
    )
    # Each language has 50 documents, 38 of which are at or below the quantile.
    assert_rows(
        result_df.where("NOT kept").groupBy("lang").count(), [("a", 12), ("b", 12)]
    )


def test_rejects_one_third_noise_regardless_of_trusted_fraction(spark):
    rng = random.Random(5)
    clean_rows = [
        (i, generate_zipf_text(rng, 100), ["all", "some"][i % 2]) for i in range(120)
    ]
    # Synthetic corrupted text. Every row is distinct.
    noisy_rows = [
        (i, generate_zipf_text(rng, i - 120, "###"), ["all", "some"][i % 2])
        for i in range(200, 260)
    ]
    clean_language_rows = [
        (i, generate_zipf_text(rng, 100), "spotless") for i in range(120, 140)
    ]
    docs_df = documents(spark, [*clean_rows, *clean_language_rows, *noisy_rows])
    trusted_df = docs_df.where("doc_id < if(lang = 'some', 80, 200)")
    results = score_quality(docs_df, trusted_df).collect()
    assert sorted(row.doc_id for row in results if not row.kept) == list(
        range(200, 260)
    )
    assert all(row.max_perplexity is not None for row in results)


def test_duplicates_do_not_skew_perplexity_threshold(spark):
    rng = random.Random(4)
    clean_rows = [(i, generate_zipf_text(rng, 100), "ab"[i % 2]) for i in range(160)]
    base_words, noisy_text = generate_words(0, 100), generate_zipf_text(rng, 100, "###")
    near_duplicates = [
        (i, " ".join(replace_random_words(base_words, rng, 1)), "a")
        for i in range(200, 400)
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            *near_duplicates,
            *((i, noisy_text, "b") for i in range(400, 600)),
        ],
    )
    trusted_df = docs_df.where("doc_id < 80 OR doc_id BETWEEN 200 AND 239")
    rejected_rows = score_quality(docs_df, trusted_df).where("NOT kept").collect()
    assert sorted(row.doc_id for row in rejected_rows) == list(range(400, 600))


def test_empty_input_or_no_trusted_documents(spark):
    empty_df = documents(spark, [])
    assert score_quality(empty_df, empty_df).count() == 0
    result_df = score_quality(documents(spark, {1: "some text", 2: None}), empty_df)
    assert_rows(
        result_df.select("doc_id", "perplexity", "kept"),
        [(1, None, True), (2, None, False)],
    )
