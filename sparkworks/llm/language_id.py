"""Language identification using unigram models over a shared, fixed subword vocabulary.

Each language has its own probability for each subword. A text's likelihood is summed over all its
segmentations, so no language is penalized by a segmentation that favors another. The probabilities
are learned by expectation-maximization (EM) on the word counts of all labelled text.

Words are normalized by lowercasing, replacing non-letters with a space and prepending a space.
Subwords do not span whitespace, so each distinct word in a batch slice is scored only once. The
forward algorithm takes one step per byte, so long words are split after every 256 characters.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.arrays import (
    Batches,
    RaggedArray,
    slice_batches,
    lengths_to_offsets,
    find_run_boundaries,
    split_words,
)
from sparkworks.llm.segmentation import Lattice, Trie
from sparkworks.llm.tables import select_id_and_text, store
from sparkworks.plans.staging import release_stage

UNDETERMINED = "und"
# With 50,000 subwords, a model with this many languages is a 100 MB broadcast.
MAX_LANGUAGES = 512

_MAX_SLICE_BYTES = 8 << 20
_MAX_WORD_LENGTH = 256
_OVERLONG_WORD_PATTERN = re.compile(rf"\S{{{_MAX_WORD_LENGTH}}}", re.ASCII)
# Size limits per lattice: input bytes, and input bytes times the number of languages.
_LATTICE_BYTES = 200_000
_LATTICE_CELLS = 4_000_000


class LanguageModels(NamedTuple):
    """Unigram log probabilities, with one row per subword and one column per language."""

    languages: list[str]
    trie: Trie
    log_probabilities: np.ndarray
    log_priors: np.ndarray


def fit_language_models(
    docs: DataFrame,
    vocabulary: Sequence[bytes],
    steps: int = 3,
    smoothing: float = 0.01,
) -> LanguageModels:
    """Train on all rows that have a non-null ``lang`` and at least one letter in ``text``.

    Duplicate rows are all counted. Subword probabilities start uniform, and ``smoothing`` is added
    to the expected counts in each EM step. If no rows qualify, the result has no languages.
    """
    labelled = docs.select("lang", "text").where(
        F.isnotnull("lang") & F.col("text").rlike(r"\pL")
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"cannot learn more than {MAX_LANGUAGES} languages")
    log_priors = np.log(
        np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    )
    uniform = np.full(
        (len(vocabulary), len(doc_counts)), -np.log(len(vocabulary)), np.float32
    )
    models = LanguageModels(list(doc_counts), Trie.of(vocabulary), uniform, log_priors)
    if not doc_counts:
        return models

    language_index = (
        F.array_position(F.lit(models.languages), F.col("lang")) - 1
    ).alias("language")
    word_counts = store(
        labelled.select(language_index, "text")
        .mapInArrow(_count_words, "language bigint, word string, count bigint")
        .groupBy("language", "word")
        .agg(F.sum("count").alias("count"))
        .sortWithinPartitions("language", "word")
    )
    for _ in range(steps):
        counts = _compute_expected_counts(word_counts, models) + smoothing
        log_probabilities = np.log(counts / counts.sum(axis=0)).astype(np.float32)
        models = models._replace(log_probabilities=log_probabilities)
    release_stage(word_counts)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, including duplicate and null ids.

    The prediction uses the full text and no other column. ``score`` is the posterior probability of
    the most likely language, with ties broken alphabetically. Null texts and texts without letters
    get ``und`` and a score of 0, as do all texts if the model has no languages.
    """
    shared = _broadcast_models(docs, models)

    def predict(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=_MAX_SLICE_BYTES):
            predictions, scores = _predict(
                batch["text"], _load_broadcast_models(shared)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )

    return select_id_and_text(docs).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the distinct normalized words, and each text encoded as indices into them."""
    raw_words, word_ids = split_words(texts)
    if pc.any(pc.greater(pc.utf8_length(raw_words), _MAX_WORD_LENGTH)).as_py():
        wrapped_texts = [
            _OVERLONG_WORD_PATTERN.sub(r"\g<0> ", text) for text in texts.to_pylist()
        ]
        raw_words, word_ids = split_words(pa.array(wrapped_texts))
    has_letter = pc.match_substring_regex(raw_words, r"\pL")
    letters = pc.replace_substring_regex(pc.utf8_lower(raw_words), r"[^\pL\pM]+", " ")
    space_prefixed = pc.binary_replace_slice(pc.ascii_trim(letters, " "), 0, 0, " ")
    encoded = pc.if_else(has_letter, space_prefixed, None).dictionary_encode()
    normalized_ids = encoded.indices.fill_null(-1).to_numpy()[word_ids.values]
    return encoded.dictionary, RaggedArray(normalized_ids, word_ids.offsets).where(
        normalized_ids >= 0
    )


def _predict(texts: pa.Array, models: LanguageModels) -> tuple[pa.Array, np.ndarray]:
    if not models.languages:
        return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
    words, word_ids = split_normalized_words(texts)
    text_ids = word_ids.owners
    log_scores = np.tile(models.log_priors, (len(texts), 1))
    for start, end in _lattice_ranges(words, len(models.languages)):
        log_likelihoods = Lattice(words[start:end], models.trie).log_likelihoods(
            models.log_probabilities
        )
        positions = np.flatnonzero((word_ids.values >= start) & (word_ids.values < end))
        chunk_text_ids = text_ids[positions]
        chunk_word_ids = word_ids.values[positions] - start
        for language, word_scores in enumerate(log_likelihoods.T):
            log_scores[:, language] += np.bincount(
                chunk_text_ids, word_scores[chunk_word_ids], len(texts)
            )

    has_letter = word_ids.lengths > 0
    best_indices = np.where(
        has_letter, log_scores.argmax(axis=1), len(models.languages)
    )
    posterior = 1 / np.exp(log_scores - log_scores.max(axis=1, keepdims=True)).sum(
        axis=1
    )
    return (
        pa.array([*models.languages, UNDETERMINED]).take(best_indices),
        posterior * has_letter,
    )


def _lattice_ranges(words: pa.Array, language_count: int) -> Iterator[tuple[int, int]]:
    max_bytes = min(_LATTICE_BYTES, _LATTICE_CELLS // language_count)
    return pairwise(
        find_run_boundaries(
            lengths_to_offsets(pc.binary_length(words).to_numpy())[:-1] // max_bytes
        )
    )


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for language in batch["language"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        for language, language_batch in _split_by_language(batch):
            for rows in slice_batches([language_batch], max_bytes=_MAX_SLICE_BYTES):
                words, word_ids = split_normalized_words(rows["text"])
                counts = np.bincount(word_ids.values, minlength=len(words))
                languages = np.full(len(words), language)
                yield pa.record_batch(
                    {"language": languages, "word": words, "count": counts}
                )


def _compute_expected_counts(
    word_counts: DataFrame, models: LanguageModels
) -> np.ndarray:
    """Return the expected counts as a subword-by-language matrix.

    Counts are aggregated on the executors, so the driver collects at most one row per matrix entry.
    """
    shared = _broadcast_models(word_counts, models)
    partial_counts = word_counts.mapInArrow(
        partial(_run_expectation_step, shared), "cell bigint, count double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    shared.destroy()
    counts = np.zeros(models.log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _run_expectation_step(shared: Broadcast, batches: Batches) -> Batches:
    models = _load_broadcast_models(shared)
    counts_by_language: dict[int, np.ndarray] = {}
    for batch in slice_batches(batches, "word", _MAX_SLICE_BYTES):
        for language, rows in _split_by_language(batch):
            for start, end in _lattice_ranges(rows["word"], 1):
                counts = Lattice(rows["word"][start:end], models.trie).expected_counts(
                    models.log_probabilities[:, language],
                    rows["count"][start:end].to_numpy(),
                )
                counts_by_language[language] = (
                    counts_by_language.get(language, 0) + counts
                )
    for language, counts in counts_by_language.items():
        subword_ids = np.flatnonzero(counts)
        flat_indices = subword_ids * len(models.languages) + language
        yield pa.record_batch({"cell": flat_indices, "count": counts[subword_ids]})


def _broadcast_models(df: DataFrame, models: LanguageModels) -> Broadcast:
    """Broadcast the models as plain tuples.

    Broadcasts pickle classes by reference, so the value must not contain this package's classes.
    """
    return df.sparkSession.sparkContext.broadcast(
        tuple(models._replace(trie=tuple(models.trie)))
    )


def _load_broadcast_models(shared: Broadcast) -> LanguageModels:
    models = LanguageModels(*shared.value)
    return models._replace(trie=Trie(*models.trie))
