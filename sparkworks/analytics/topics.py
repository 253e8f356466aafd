"""Cluster the files of a corpus by topic using label propagation between files and words.

Each file is initially labelled with its most distinctive word. Each iteration assigns every word to
the topic where it is most overrepresented, merges topics into larger ones with high affinity for
their words, and relabels each file by a weighted vote of its words. Redundant topics are eliminated
along the way, so neither the topic count nor the vocabulary size is capped. An iteration scans the
file-word table twice in place, regardless of topic count, and only aggregates leave the executors.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.analytics.corpus import count_words_per_file
from sparkworks.functions.arithmetic import decimal_sort_key
from sparkworks.operators.joins import join_unique, last_per_key
from sparkworks.operators.ranking import top_k, top_k_per_group
from sparkworks.operators.relational import with_position
from sparkworks.plans.iteration import Loop
from sparkworks.plans.pinned import PinnedTable, block_count
from sparkworks.plans.sizing import MeasuredTable, measure
from sparkworks.plans.staging import checkpoint, keep_with_totals, stage

logger = logging.getLogger(__name__)

UNASSIGNED, UNASSIGNED_NAME = -1, "(unassigned)"
# Merge a topic into a larger one whose affinity for its words is at least this fraction of its own.
_MERGE_AFFINITY = 0.2
# Leave a file unassigned if its topic affinity is below this fraction of the topic's average.
_MIN_TOPIC_AFFINITY = 0.2


def cluster_by_topic(
    lines: DataFrame, k: int | None = None, num_keywords: int = 5
) -> DataFrame:
    """Return ``(file_name, topic, topic_words, topic_files)`` for each file with at least one word.

    Topics are numbered from 0, largest first. ``topic_words`` holds a topic's keywords and
    ``topic_files`` its file count. The number of topics is inferred from the data. If ``k`` is set,
    only the ``k`` largest are kept and the remaining files are reassigned to them. Files that match
    no topic are ``UNASSIGNED``.
    """
    spark = lines.sparkSession
    counts, totals = keep_with_totals(
        count_words_per_file(lines), stage, pairs=F.count("*")
    )
    with Loop(spark, totals["pairs"], block_count(spark, totals["pairs"])) as loop:
        return loop.hand_back(_fit_topics(loop, loop.bring_in(counts), k, num_keywords))


def _fit_topics(
    loop: Loop, counts: DataFrame, k: int | None, num_keywords: int
) -> DataFrame:
    """Compute the result of :func:`cluster_by_topic`.

    The result is backed by materialized tables, so it remains valid after the loop exits.
    """
    size_aggs = F.count("*").alias("size"), F.sum(_word_weight()).alias("file_mass")
    file_stats = measure(counts.groupBy("file_name").agg(*size_aggs))
    word_stats = checkpoint(
        counts.groupBy("word").agg(
            F.count("*").alias("files"),
            F.sum(_word_weight()).alias("word_mass"),
            F.sum(F.log("count")).alias("repetition"),
        )
    )
    pinned = PinnedTable.of(loop, counts, "file_name", "word", file_stats.rows)
    # Words that occur in only one file cannot link it to other files.
    shared_words = word_stats.where("files > 1")
    shared_counts = pinned.join(shared_words, "word", reused=True)
    total_mass = shared_words.agg(F.sum("word_mass")).first()[0] or 1.0

    members = _refine_topics(
        pinned,
        shared_counts,
        _initialize_topics(shared_counts.rows, file_stats.count),
        total_mass,
    )
    if k is not None:
        members = _refine_topics(
            pinned, shared_counts, _filter_largest_topics(members, k), total_mass
        )
    members = measure(_drop_weak_members(members, file_stats))

    topics = _describe_topics(
        pinned, members, word_stats, file_stats.count, num_keywords
    )
    assignments = join_unique(
        join_unique(file_stats.rows, members, "file_name"), topics, "label"
    )
    defaults = {"topic": UNASSIGNED, "topic_words": UNASSIGNED_NAME}
    defaults["topic_files"] = file_stats.count - members.count
    return assignments.select("file_name", *defaults).fillna(defaults)


def _word_weight() -> Column:
    """Return the log-scaled term frequency, recomputed on use as counts take far less space."""
    return F.log1p("count")


def _initialize_topics(shared_counts: DataFrame, file_count: int) -> DataFrame:
    """Return ``(file_name, label, mass)``, labelling each file with its most distinctive word.

    A word scores highly if it repeats within some files and is absent from most.
    """
    idf = F.log((file_count + 1) / F.col("files"))
    score = _word_weight() * idf * F.sqrt((F.col("repetition") + 1) * idf)
    label = F.max_by("word", F.struct(decimal_sort_key(score), "word")).alias("label")
    return stage(
        shared_counts.groupBy("file_name").agg(
            label, F.sum(_word_weight()).alias("mass")
        )
    )


def _refine_topics(
    counts: PinnedTable,
    shared_counts: PinnedTable,
    members: DataFrame,
    total_mass: float,
) -> DataFrame:
    """Propagate labels until the assignments converge or stall.

    Iteration has stalled when the topic count is unchanged and reassignments stop decreasing.
    """
    prev_topic_count = prev_moved_count = math.inf
    while True:
        shares = measure(
            members.groupBy("label").agg((F.sum("mass") / total_mass).alias("share"))
        )
        assignments = measure(
            join_unique(members.select("file_name", "label"), shares, "label")
        )
        prev_labels = assignments.renamed("before", "file_name", "share")
        reassigned = join_unique(
            _assign_topics_by_vote(counts, shared_counts, assignments),
            prev_labels,
            "file_name",
        )
        moved_count = F.count_if(~F.col("label").eqNullSafe(F.col("before")))
        members, totals = keep_with_totals(reassigned, moved=moved_count)
        logger.info("%d files moved among %d topics", totals["moved"], shares.count)
        is_stalled = (
            shares.count == prev_topic_count and totals["moved"] >= prev_moved_count
        )
        if is_stalled or not totals["moved"]:
            return members
        prev_topic_count = shares.count
        prev_moved_count = totals["moved"]


def _assign_topics_by_vote(
    counts: PinnedTable, shared_counts: PinnedTable, assignments: MeasuredTable
) -> DataFrame:
    """Return ``(file_name, label, votes, mass)``, labelling each file by weighted word votes."""
    labelled = shared_counts.join(assignments.rows, "file_name")
    usage_aggs = {
        "used": (F.sum, _word_weight()),
        "in_one_file": (F.max, _word_weight()),
    }
    word_usage = shared_counts.loop.cache(
        labelled.totals("word", "word_mass", "label", "share", **usage_aggs)
    )
    # Subtract the largest single-file contribution so that no topic depends on one file alone.
    score = F.expr("(used - in_one_file) / word_mass * ln(used / word_mass / share)")
    scored = word_usage.select(
        "word", decimal_sort_key(score).alias("strength"), "share", "label"
    )
    word_topics = last_per_key(scored, ["word"], ["strength", "share"])
    word_topics = checkpoint(
        word_topics.selectExpr("word", "greatest(strength, 0) strength", "label owner")
    )

    # Only shared words are assigned a topic, so the join excludes all other words from the vote.
    vote_aggs = {
        "votes": (F.sum, _word_weight() * F.col("strength")),
        "mass": (F.sum, _word_weight()),
    }
    vote_totals = counts.join(word_topics, "word").totals(
        "file_name", "owner", **vote_aggs
    )
    top_topic = F.max(
        F.struct(decimal_sort_key("votes").alias("votes"), "label")
    ).alias("winner")
    reassigned = stage(
        join_unique(
            vote_totals,
            _find_topic_merges(word_usage, word_topics),
            "owner",
            keep=stage,
        )
        .groupBy("file_name", F.coalesce("label", "owner").alias("label"))
        .agg(F.expr("sum(votes) AS votes"), F.expr("sum(mass) AS mass"))
        .groupBy("file_name")
        .agg(top_topic, F.expr("sum(mass) AS mass"))
        .select("file_name", "winner.*", "mass")
    )
    word_usage.unpersist()
    return reassigned


def _find_topic_merges(word_usage: DataFrame, word_topics: DataFrame) -> DataFrame:
    """Return ``(owner, label)``, mapping each topic to its merge target.

    The target is the largest topic whose affinity for the owner's words meets the merge threshold.
    """
    affinity = F.expr("sum(strength * (used / share - word_mass)) AS affinity")
    self_affinity = F.expr("max(if(label = owner, affinity, NULL))").over(
        Window.partitionBy("owner")
    )
    # Both sides are already partitioned by word, so this join needs no shuffle.
    return (
        word_usage.join(word_topics.hint("shuffle_hash"), "word")
        .groupBy("owner", "label", "share")
        .agg(affinity)
        .where("affinity > 0")
        .withColumn("own", self_affinity)
        .where(F.col("affinity") >= _MERGE_AFFINITY * F.col("own"))
        .groupBy("owner")
        .agg(
            F.max_by("label", F.struct(decimal_sort_key("share"), "label")).alias(
                "label"
            )
        )
    )


def _filter_largest_topics(members: DataFrame, k: int) -> DataFrame:
    largest = top_k(members.groupBy("label").count(), [F.desc("count"), "label"], k)
    return join_unique(members, largest.select("label"), "label", "inner")


def _drop_weak_members(members: DataFrame, file_stats: MeasuredTable) -> DataFrame:
    """Return ``(file_name, label)``, excluding files with low affinity for their topic."""
    affinities = join_unique(members, file_stats, "file_name", "inner")
    affinities = stage(
        affinities.selectExpr("file_name", "label", "votes / file_mass AS leaning")
    )
    topic_means = affinities.groupBy("label").agg(F.avg("leaning").alias("usual"))
    meets_cutoff = F.col("leaning") >= _MIN_TOPIC_AFFINITY * F.col("usual")
    return (
        join_unique(affinities, topic_means, "label", "inner")
        .where(meets_cutoff)
        .select("file_name", "label")
    )


def _describe_topics(
    counts: PinnedTable,
    members: MeasuredTable,
    word_stats: DataFrame,
    file_count: int,
    num_keywords: int,
) -> DataFrame:
    """Return ``(label, topic, topic_words, topic_files)`` with each topic's keywords and size.

    Keywords occur in a much larger share of the topic's files than of the corpus as a whole.
    """
    sizes = members.rows.groupBy("label").agg(F.expr("-count(*) AS largest_first"))
    sizes = with_position(sizes, [], ["largest_first", "label"]).selectExpr(
        "label", "position - 1 AS topic", "-largest_first AS topic_files"
    )
    labelled = counts.join(members.rows, "file_name").join(
        word_stats.select("word", "files"), "word"
    )
    doc_freqs = stage(labelled.rows.groupBy("label", "word", "files").count())
    share = F.col("count") / F.col("topic_files")
    score = decimal_sort_key(share * F.log(share * file_count / F.col("files")))
    keywords = top_k_per_group(
        join_unique(doc_freqs, sizes, "label", "inner"),
        ["label"],
        [score.desc(), "word"],
        num_keywords,
    )
    sorted_keywords = F.sort_array(F.collect_list(F.struct("rank", "word")))
    topic_words = F.array_join(sorted_keywords["word"], " ").alias("topic_words")
    return keywords.groupBy("label", "topic", "topic_files").agg(topic_words)
