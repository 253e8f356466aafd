"""Reports on a corpus of text lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.functions.arithmetic import decimal_sort_key
from sparkworks.functions.text import utf8_length, words
from sparkworks.operators.joins import join_unique
from sparkworks.operators.ranking import top_k, top_k_per_group
from sparkworks.operators.sketches import (
    approx_distinct_with_total,
    approx_frequent_values,
)
from sparkworks.operators.words import explode_words, word_count
from sparkworks.plans.evaluation import evaluate_once
from sparkworks.plans.ordered_groups import OrderedGroups
from sparkworks.plans.sizing import measure
from sparkworks.plans.staging import checkpoint, keep_with_totals, stage

# Files within both limits fit easily in memory. Prose of this size repeats so few words that
# shuffling the raw text is cheaper than shuffling one row per distinct word.
_SMALL_FILE_BYTES = 64 * 1024
_SMALL_FILE_LINES = 4096
# Track large files by file name hash bucket to bound the broadcast size for any corpus.
_NAME_BUCKETS = 2**18


def build_word_dictionary(counts: DataFrame) -> DataFrame:
    """Return ``(word, position, count)`` from materialized counts, 1-indexed in byte order."""
    numbered = OrderedGroups.of(counts, [], ["word"], keep=None).with_position(
        "position"
    )
    return numbered.rows.select("word", "position", "count")


def count_words_per_file(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, word, count)`` for each distinct word in each file."""
    return explode_words(lines).groupBy("file_name", "word").count()


def get_top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """Return ``(rank, word, count, files, share)`` for the ``k`` most frequent words.

    Scans the input twice: to find the top words, then to compute their document frequencies.
    """
    order = [F.desc("count"), "word"]
    counts, totals = keep_with_totals(word_count(lines), words=F.sum("count"))
    top_words = F.broadcast(checkpoint(top_k(counts, order, k).drop("rank")))
    # Spark pushes the broadcast semi join below the aggregation, so only top words are shuffled.
    per_file_counts = count_words_per_file(lines).join(top_words, "word", "semi")
    doc_freqs = per_file_counts.groupBy("word").agg(F.count("*").alias("files"))
    ranked = top_k(top_words.join(doc_freqs, "word"), order, k)
    return ranked.withColumn("share", F.col("count") / (totals["words"] or 1))


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, lines, words, distinct_words, bytes)``, including files with no words.

    Small files are shuffled as raw text; large files are exploded into words and distributed across
    tasks. Scans the input three times: once to compute file sizes, then once per size class.
    """
    file_sizes = lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.sum(_line_bytes()).alias("bytes")
    )
    is_large = (F.col("bytes") > _SMALL_FILE_BYTES) | (
        F.col("lines") > _SMALL_FILE_LINES
    )
    bucket = F.pmod(F.hash("file_name"), _NAME_BUCKETS)
    large_buckets = checkpoint(
        file_sizes.where(is_large).select(bucket.alias("bucket")).distinct()
    )
    # A bucket collision sends a small file down the large-file path, which gives the same result.
    same_bucket = bucket == large_buckets["bucket"]
    small_files = lines.join(F.broadcast(large_buckets), same_bucket, "anti")
    large_files = lines.join(F.broadcast(large_buckets), same_bucket, "semi")
    return _summarize_small_files(small_files).unionByName(
        _summarize_large_files(large_files)
    )


def _line_bytes() -> Column:
    return utf8_length("line") + utf8_length("line_end")


def _summarize_small_files(lines: DataFrame) -> DataFrame:
    """Compute :func:`summarize_files` for files small enough to fit in memory."""
    files = lines.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        words(F.concat_ws(" ", F.collect_list("line"))).alias("tokens"),
        F.sum(_line_bytes()).alias("bytes"),
    )
    return files.selectExpr(
        "file_name",
        "lines",
        "bigint(size(tokens)) AS words",
        "bigint(size(array_distinct(tokens))) AS distinct_words",
        "bytes",
    )


def _summarize_large_files(lines: DataFrame) -> DataFrame:
    """Compute :func:`summarize_files` for files of any size."""
    # A null sentinel word carries each line's byte size, so one scan yields all the metrics.
    tokens = lines.select(
        "file_name",
        _line_bytes().alias("bytes"),
        F.explode_outer(F.array_append(words("line"), F.lit(None))).alias("word"),
    )
    return (
        tokens.groupBy("file_name", "word")
        .agg(
            F.expr("count(*) AS count"),
            F.expr("sum(if(word IS NULL, bytes, 0)) AS bytes"),
        )
        .groupBy("file_name")
        .agg(
            F.expr("sum(if(word IS NULL, count, 0)) AS lines"),
            F.expr("sum(if(word IS NULL, 0, count)) AS words"),
            F.expr("count(word) AS distinct_words"),
            F.expr("sum(bytes) AS bytes"),
        )
    )


def get_top_tfidf_words(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(file_name, rank, word, count, score)`` for each file's top ``k`` words by TF-IDF.

    The score is the count times ``ln(files with any word / files with this word)``.
    """
    counts = stage(count_words_per_file(lines))
    file_count = counts.select("file_name").distinct().count()
    idf = counts.groupBy("word").agg(F.log(file_count / F.count("*")).alias("rarity"))
    scored = join_unique(counts, idf, "word", "inner").selectExpr(
        "*", "count * rarity AS score"
    )
    ranked = top_k_per_group(
        scored, ["file_name"], [decimal_sort_key("score").desc(), "word"], k
    )
    return ranked.select("file_name", "rank", "word", "count", "score")


def find_collocations(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Return ``(first_word, second_word, count, lift)`` for frequent bigrams within lines.

    Lift is the ratio of the observed count to the count expected if the words were independent.
    Bigrams below ``min_count`` are omitted but still contribute to the expected counts.
    """
    tokens = evaluate_once(lines.select("line"), {"words": words("line")}).where(
        "size(words) > 1"
    )
    bigram_expr = (
        "arrays_zip(slice(words, 1, size(words) - 1), slice(words, 2, size(words)))"
    )
    bigrams = tokens.selectExpr(f"inline({bigram_expr}) AS (first_word, second_word)")
    bigrams = bigrams.groupBy(bigrams.columns).count()
    bigrams, totals = keep_with_totals(bigrams, stage, all=F.sum("count"))
    marginals = measure(
        bigrams.selectExpr(
            "stack(2, first_word, count, 0L, second_word, 0L, count) AS (word, a, b)"
        )
        .groupBy("word")
        .agg(F.sum("a").alias("begins"), F.sum("b").alias("ends"))
        .where(F.greatest("begins", "ends") >= min_count)
    )

    first = marginals.renamed("first_word", "begins", "_")
    second = marginals.renamed("second_word", "_", "ends")
    joined = join_unique(
        bigrams.where(F.col("count") >= min_count), first, "first_word"
    ).drop("_")
    joined = join_unique(joined, second, "second_word", keep=stage)
    lift = F.col("count") / F.col("begins") * (totals["all"] or 0) / F.col("ends")
    return joined.select(*bigrams.columns, lift.alias("lift"))


def estimate_vocabulary_sizes(lines: DataFrame) -> DataFrame:
    """Estimate ``(scope, file_name, words, distinct_words)`` per file and for the whole corpus.

    The corpus row has an empty ``file_name``.
    """
    return approx_distinct_with_total(
        explode_words(lines), "file_name", "word"
    ).selectExpr(
        "if(is_total, 'corpus', 'file') AS scope",
        "if(is_total, '', file_name) AS file_name",
        "values AS words",
        "distinct_values AS distinct_words",
    )


def estimate_frequent_words(
    lines: DataFrame, min_share: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Return frequent words as ``(word, estimate, total_words)`` without a vocabulary shuffle."""
    frequent = approx_frequent_values(
        explode_words(lines), "word", min_share, max_error
    )
    return frequent.withColumnRenamed("total", "total_words")
