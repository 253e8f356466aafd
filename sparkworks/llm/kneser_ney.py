"""Per-language interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998).

Let c be the count of an n-gram (below the highest order, its continuation count: the number of
distinct words that precede it) and D(c) one of three discounts::

    p(w | h) = (c(h w) - D(c(h w))) / c(h *) + backoff(h) * p(w | h without its first word)

Each observed context has the weight log backoff(h), and each observed n-gram has the log ratio of
its probability to its backoff estimate. A text's log probability is then the sum of count times
weight over all its n-grams. Scoring is therefore a single join of counts with a sharded weight
table, and the model is never broadcast or collected.

Most n-grams are singletons, and all statistics can be derived from the repeated n-grams and from
totals. For example, an n-gram's continuation count is its number of occurrences minus the repeat
occurrences of its left extensions.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.ngram_counts import count_ngrams
from sparkworks.llm.ngram_keys import KEY_BITS
from sparkworks.llm.ngram_shards import (
    MESSAGE_SCHEMA,
    ShardLayout,
    add_answers,
    answers,
    pack_shard,
    requests,
)
from sparkworks.llm.tables import (
    SkewAwareAggregate,
    split_in_half,
    select_id_and_text,
    store,
    store_with_metric,
)
from sparkworks.operators.joins import join_unique
from sparkworks.operators.relational import union_all
from sparkworks.plans.staging import release_stage

# Discounts for counts of 1, 2, and 3 or more, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Weights are fixed-point values with this scale, so sums do not depend on the order of addition.
_WEIGHT_SCALE = 2**24
_KEYS_PER_SHARD = 500_000
# The key filter is the only broadcast. It is capped at 32 MB; past that, false positives increase.
_FILTER_BITS_PER_KEY, _MAX_FILTER_BITS = 16, 28
# Each shard replica serves this many documents' worth of lookups, so task count scales with input.
_DOCUMENTS_PER_COPY = 20_000


@dataclass(frozen=True)
class NgramModel:
    """The materialized shards of the weight table, and a bitmap of the keys they may contain."""

    layout: ShardLayout
    shards: DataFrame
    key_filter: Broadcast

    def release(self) -> None:
        """Release the shards and the bitmap. Previously computed perplexities remain readable."""
        release_stage(self.shards)
        self.key_filter.destroy()


def fit_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    vocabulary_size: int = 1_000_000,
    prune: bool = False,
) -> NgramModel:
    """Train on the ``text`` of all rows, separately for each ``lang`` value, including null.

    Case and punctuation are preserved, and the end of a text counts as a token. Unigrams back off
    to a uniform distribution over ``vocabulary_size`` words, which determines the probability of
    unseen words but does not limit the learned vocabulary.

    With ``prune``, singleton n-grams of order 2 or higher get no weight of their own. They still
    count in all totals and discounts, and their probability mass goes to their context's backoff.
    """
    if order < 1 or vocabulary_size < 1:
        raise ValueError("order and vocabulary_size must be positive")
    counts = _count_ngrams_by_order(docs, order, prune)
    uniform_prob = F.lit(1 / vocabulary_size)
    weights = []
    stages = []
    lower_order = None
    key_count = 0
    for n in range(1, order + 1):
        ngrams = store(_with_adjusted_counts(counts[n], counts.get(n + 1)))
        discounted = _with_discounts(ngrams).where(F.isnotnull("gram"))
        contexts = _aggregate_contexts(discounted, counts[n], counts.get(n - 1))
        lower_order = _interpolate(
            contexts.join(discounted, spread_by="gram"), lower_order, uniform_prob
        )
        backoff = F.col("backoff") * (uniform_prob if n == 1 else 1)
        weights.append(contexts.rows.select("context", F.ln(backoff)))
        weights.append(lower_order.select("gram", "weight"))
        stages += [contexts.rows, lower_order]
        key_count += contexts.members
        release_stage(ngrams, *([counts.pop(n - 1)] if n > 1 else []))
    release_stage(counts[order])
    model = _build_sharded_model(
        union_all(*(df.toDF("key", "weight") for df in weights)), order, key_count
    )
    release_stage(*stages)
    return model


def compute_perplexities(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, perplexity)`` from each document's ``text`` and ``lang``.

    Document ids must be unique. Tokens are the words plus an end-of-text marker. A word that equals
    the previous two is scored as unseen, so that a text cannot achieve a low perplexity by
    repeating a common word. Perplexity is null for texts without words, which have no tokens, and
    for languages missing from the model.
    """
    splits = split_in_half(select_id_and_text(docs, _language_hash()))
    docs_per_replica = len(splits) * _DOCUMENTS_PER_COPY << model.layout.shard_bits
    num_replicas = max(1, math.ceil(docs.count() / docs_per_replica))
    return union_all(
        *(store(_score_texts(texts, model, num_replicas)) for texts in splits)
    )


def _score_texts(texts: DataFrame, model: NgramModel, num_replicas: int) -> DataFrame:
    lookup_requests = texts.mapInArrow(
        partial(requests, model.layout, model.key_filter), MESSAGE_SCHEMA
    )
    shard_replicas = model.shards.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    log_probabilities = (
        shard_replicas.drop("filter")
        .union(
            lookup_requests.withColumn("lane", F.spark_partition_id() % num_replicas)
        )
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", F.asc_nulls_first("origin"))
        .mapInArrow(answers, "origin bigint, parts array<binary>")
        .groupBy("origin")
        .applyInArrow(add_answers, "doc_id bigint, n_tokens bigint, weight bigint")
        .groupBy("doc_id", "n_tokens")
        .agg((F.sum("weight") / _WEIGHT_SCALE).alias("log_probability"))
    )
    perplexity_expr = (
        "if(log_probability < 0, exp(-log_probability / n_tokens), NULL) AS perplexity"
    )
    return log_probabilities.selectExpr("doc_id", "n_tokens", perplexity_expr)


def _language_hash() -> Column:
    return F.xxhash64("lang").alias("language")


def _count_ngrams_by_order(
    docs: DataFrame, order: int, prune: bool
) -> dict[int, DataFrame]:
    """Return the materialized result of :func:`count_ngrams` for each n-gram order."""
    splits = (
        texts.drop("doc_id")
        for texts in split_in_half(select_id_and_text(docs, _language_hash()))
    )
    stages, byte_counts = zip(
        *(store_with_metric(texts, F.sum(F.octet_length("text"))) for texts in splits)
    )
    counts = {
        n: store(
            count_ngrams(
                union_all(*stages), sum(byte_counts), n, lump_singletons=prune and n > 1
            )
        )
        for n in range(order, 0, -1)
    }
    release_stage(*stages)
    return counts


def _with_adjusted_counts(
    counts: DataFrame, higher_order: DataFrame | None
) -> DataFrame:
    """Add the adjusted ``count`` used by the model, and each n-gram's number of ``extensions``.

    Extensions are the unpruned higher-order n-grams that have this n-gram as their suffix.
    """
    ngrams = counts.where(F.isnotnull("language"))
    default_columns = {"count": F.col("occurrences"), "extensions": F.lit(0)}
    if higher_order is None:
        return ngrams.withColumns(default_columns)
    suffix_stats = higher_order.where(F.isnotnull("suffix")).groupBy(
        F.col("suffix").alias("gram")
    )
    suffix_stats = suffix_stats.agg(
        F.count("*").alias("extensions"),
        F.sum(F.col("occurrences") - 1).alias("repeats"),
    )
    unpruned = ngrams.where(F.isnotnull("gram")).join(
        suffix_stats.hint("merge"), "gram", "left"
    )
    # A count can only fall below 1 through a key collision.
    adjusted_count = F.greatest(F.expr("occurrences - repeats"), F.lit(1))
    unpruned = (
        unpruned.fillna(0, ["extensions", "repeats"])
        .withColumn("count", adjusted_count)
        .drop("repeats")
    )
    return unpruned.unionByName(
        ngrams.where(F.isnull("gram")).withColumns(default_columns)
    )


def _with_discounts(ngrams: DataFrame) -> DataFrame:
    """Add each n-gram's discount, estimated per language from the counts of counts."""
    count_of_counts = {
        c: F.sum(F.expr(f"if(count = {c}, kinds, 0)")) for c in (1, 2, 3, 4)
    }
    scale = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimates = [
        c - (c + 1) * scale * F.try_divide(count_of_counts[c + 1], count_of_counts[c])
        for c in (1, 2, 3)
    ]
    is_valid = (F.least(*count_of_counts.values()) > 0) & (F.least(*estimates) > 0)
    discounts = F.when(is_valid, F.array(estimates)).otherwise(
        F.lit(list(FALLBACK_DISCOUNTS))
    )
    language_discounts = ngrams.groupBy("language").agg(discounts.alias("discounts"))
    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    return join_unique(ngrams, language_discounts, "language", "inner").withColumn(
        "discount", discount
    )


def _aggregate_contexts(
    discounted: DataFrame, counts: DataFrame, lower_order: DataFrame | None
) -> SkewAwareAggregate:
    """Compute the ``total`` count and ``backoff`` of each context that has an unpruned n-gram."""
    context_counts = counts.where(F.isnull("language"))
    if lower_order is not None:
        context_counts = context_counts.union(lower_order.where(F.isnotnull("suffix")))
    context_counts = context_counts.selectExpr("gram AS context", "occurrences AS seen")
    unpruned_totals = discounted.groupBy("context").agg(
        F.count("*").alias("members"),
        *(F.sum(name).alias(name) for name in ("occurrences", "count", "discount")),
    )
    pruned_count = F.greatest(F.expr("seen - occurrences"), F.lit(0))
    total = F.col("count") + pruned_count
    backoff = (F.col("discount") + pruned_count) / total
    joined = unpruned_totals.join(context_counts.hint("merge"), "context")
    return SkewAwareAggregate.of(
        joined.select(
            "context", "members", total.alias("total"), backoff.alias("backoff")
        )
    )


def _interpolate(
    ngrams: DataFrame, lower_order: DataFrame | None, uniform_prob: Column
) -> DataFrame:
    """Interpolate with the lower order and materialize ``(gram, weight, extensions, probability)``.

    The probability is kept only where a higher-order n-gram will need it.
    """
    ngrams = ngrams.selectExpr(
        "gram", "suffix", "extensions", "backoff", "(count - discount) / total AS own"
    )
    if lower_order is None:
        return _compute_weights(ngrams.withColumn("lower", uniform_prob))
    suffixes = lower_order.selectExpr(
        "gram AS suffix", "extensions AS members", "probability AS lower"
    )
    suffixes = SkewAwareAggregate.of(suffixes.where("members > 0"))
    weights = _compute_weights(suffixes.join(ngrams, spread_by="gram"))
    release_stage(suffixes.rows)
    return weights


def _compute_weights(ngrams: DataFrame) -> DataFrame:
    weight_expr = "ln(1 + own / (backoff * lower)) AS weight"
    probability_expr = "if(extensions > 0, own + backoff * lower, NULL) AS probability"
    return store(ngrams.selectExpr("gram", weight_expr, "extensions", probability_expr))


def _build_sharded_model(weights: DataFrame, order: int, key_count: int) -> NgramModel:
    shard_bits = (key_count // _KEYS_PER_SHARD).bit_length()
    filter_bits = min(
        ((key_count + 1) * _FILTER_BITS_PER_KEY).bit_length(), _MAX_FILTER_BITS
    )
    layout = ShardLayout(order, shard_bits, filter_bits)

    def pack(rows: pa.Table) -> pa.Table:
        return pack_shard(layout, rows)

    shards = store(
        weights.withColumn("weight", F.round(F.col("weight") * _WEIGHT_SCALE))
        .withColumn("shard", F.shiftright("key", KEY_BITS - shard_bits))
        .groupBy("shard")
        .applyInArrow(pack, f"{MESSAGE_SCHEMA}, filter binary")
    )
    key_filter = np.zeros(
        (1 << shard_bits, 1 << (filter_bits - shard_bits - 3)), dtype=np.uint8
    )
    for shard, bitmap in shards.select("shard", "filter").collect():
        key_filter[shard] = np.frombuffer(bitmap, np.uint8)
    broadcast_filter = weights.sparkSession.sparkContext.broadcast(key_filter.ravel())
    return NgramModel(layout, shards, broadcast_filter)
