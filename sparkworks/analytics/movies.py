"""Reports on movie listings ``(title, genres)``. Listings are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.functions.text import packed_fields, trim
from sparkworks.operators.aggregates import count_by_value
from sparkworks.operators.joins import join_unique
from sparkworks.operators.ranking import top_k_per_group
from sparkworks.plans.sizing import measure
from sparkworks.plans.staging import checkpoint

GENRE_SEPARATOR = "|"
_TRAILING_YEAR_PATTERN = r"\(([0-9]{4})\)\z"


def count_by_genre(movies: DataFrame) -> DataFrame:
    """Return ``(genre, count)`` with the number of occurrences of each genre."""
    return count_by_value(movies, "genres", GENRE_SEPARATOR, "genre")


def get_top_genres_per_year(movies: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(year, rank, genre, count)`` for the top ``k`` genres per year.

    Only movies whose title ends with a year in parentheses are counted.
    """
    year = F.regexp_extract(trim("title"), _TRAILING_YEAR_PATTERN, 1)
    counts = count_by_value(
        movies.withColumn("year", year),
        "genres",
        GENRE_SEPARATOR,
        "genre",
        within=["year"],
    )
    yearly_counts = counts.where("year <> ''").withColumn(
        "year", F.col("year").try_cast("int")
    )
    ranked = top_k_per_group(yearly_counts, ["year"], [F.desc("count"), "genre"], k)
    return ranked.select("year", "rank", "genre", "count")


def count_genre_pairs(movies: DataFrame) -> DataFrame:
    """Return ``(genre_a, genre_b, movies, overlap)`` for co-occurring genres.

    ``overlap`` is the Jaccard similarity. Movies are pre-aggregated by genre set, so pairs are
    generated once per distinct set rather than once per movie.
    """
    genres = F.sort_array(F.array_distinct(packed_fields("genres", GENRE_SEPARATOR)))
    genre_sets = movies.groupBy(genres.alias("genres")).count()
    # Self-pairs give the total movie count for each genre.
    counts = checkpoint(
        genre_sets.selectExpr("*", "posexplode(genres) AS (place, genre_a)")
        .selectExpr("*", "explode(slice(genres, place + 1, size(genres))) AS genre_b")
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("count").alias("movies"))
    )
    genre_totals = measure(counts.where("genre_a = genre_b").drop("genre_b"))
    pairs = counts.where("genre_a < genre_b")
    pairs = join_unique(pairs, genre_totals.renamed("genre_a", "with_a"), "genre_a")
    pairs = join_unique(pairs, genre_totals.renamed("genre_b", "with_b"), "genre_b")
    return pairs.selectExpr(
        "genre_a", "genre_b", "movies", "movies / (with_a + with_b - movies) AS overlap"
    )
