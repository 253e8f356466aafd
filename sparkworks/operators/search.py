"""Batch search of a corpus for a DataFrame of ``(phrase_id, phrase)`` queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.functions.text import words
from sparkworks.operators.ranking import top_k_per_group
from sparkworks.operators.words import explode_words
from sparkworks.plans.sizing import measure
from sparkworks.plans.skew import balanced_join
from sparkworks.plans.staging import stage


def keyword_search(lines: DataFrame, phrases: DataFrame, k: int = 10) -> DataFrame:
    """Find the top ``k`` files that contain all words of each phrase.

    Returns ``(phrase_id, rank, file_name, hits)``. Files are ranked by total occurrences of the
    words, with ties broken by file name.
    """
    keywords = measure(
        phrases.withColumn("keywords", F.array_distinct(words("phrase"))).select(
            "phrase_id",
            F.size("keywords").alias("needed"),
            F.explode("keywords").alias("word"),
        )
    )
    occurrences = explode_words(lines.select("file_name", "line"))
    if keywords.can_broadcast:
        lookup = F.broadcast(keywords.rows)
        counts = (
            occurrences.join(lookup, "word", "left_semi")
            .groupBy("word", "file_name")
            .count()
        )
        keyword_hits = counts.join(lookup, "word")
    else:
        counts = stage(occurrences.groupBy("word", "file_name").count())
        keyword_hits = balanced_join(counts, keywords.rows, "word")

    matches = (
        keyword_hits.groupBy("phrase_id", "needed", "file_name")
        .agg(F.count("*").alias("found"), F.sum("count").alias("hits"))
        .where("found = needed")
    )
    top_matches = top_k_per_group(
        matches, ["phrase_id"], [F.desc("hits"), "file_name"], k
    )
    return top_matches.select("phrase_id", "rank", "file_name", "hits")


def phrase_search(lines: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find the files that contain each phrase as a sequence of consecutive words.

    Returns ``(phrase_id, file_name, matches, first_line_no)``. Matches cannot span lines,
    differences in whitespace are ignored, and overlapping matches are all counted.
    """
    queries = measure(
        phrases.select("phrase_id", words("phrase").alias("wanted")).where(
            "size(wanted) > 0"
        )
    )
    lines = lines.select("file_name", "line_no", words("line").alias("words"))
    word_positions = lines.select(
        "*", F.posexplode_outer("words").alias("place", "word")
    )
    find_matches = (
        _match_by_first_word if queries.can_broadcast else _match_by_alignment
    )
    return (
        find_matches(word_positions, queries.rows)
        .groupBy("phrase_id", "file_name")
        .agg(F.count("*").alias("matches"), F.min("line_no").alias("first_line_no"))
    )


def _match_by_first_word(places: DataFrame, phrases: DataFrame) -> DataFrame:
    """Broadcast-join on each phrase's first word, then compare the full phrase. Avoids a shuffle."""
    is_match = F.slice("words", F.col("place") + 1, F.size("wanted")) == F.col("wanted")
    by_first_word = phrases.withColumn("word", F.get("wanted", 0))
    return places.join(F.broadcast(by_first_word), "word").where(is_match)


def _match_by_alignment(places: DataFrame, phrases: DataFrame) -> DataFrame:
    """Group word matches by implied phrase start position and keep groups that have every term."""
    terms = phrases.select(
        "phrase_id",
        F.size("wanted").alias("needed"),
        F.posexplode("wanted").alias("term", "word"),
    )
    start_position = (F.col("place") - F.col("term")).alias("start")
    return (
        balanced_join(places.drop("words"), terms, "word")
        .groupBy("phrase_id", "needed", "file_name", "line_no", start_position)
        .count()
        .where("count = needed")
    )
