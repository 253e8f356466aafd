"""Reports on videos ``(video_id, categories, rating)``.

A video's rating counts in full towards each of its categories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.functions.arithmetic import decimal_sort_key
from sparkworks.operators.aggregates import avg_by_value, top_k_by_avg
from sparkworks.operators.ranking import top_k_per_group
from sparkworks.operators.relational import explode_values
from sparkworks.plans.ordered_groups import OrderedGroups
from sparkworks.plans.staging import checkpoint

CATEGORY_SEPARATOR = "&"


def aggregate_category_ratings(videos: DataFrame) -> DataFrame:
    """Return ``(category, listings, avg_rating)`` for each category."""
    return avg_by_value(videos, "categories", CATEGORY_SEPARATOR, "category", "rating")


def get_top_categories(videos: DataFrame, k: int = 2) -> DataFrame:
    """Return ``(rank, category, avg_rating)`` for the top ``k`` categories by mean rating."""
    return top_k_by_avg(
        videos, "categories", CATEGORY_SEPARATOR, "category", "rating", k
    )


def rank_categories(ratings: DataFrame) -> DataFrame:
    """Rank all rows from :func:`aggregate_category_ratings` by descending mean rating.

    Returns ``(category, rank, listings, avg_rating)``.
    """
    with_sort_key = ratings.withColumn("best_first", -decimal_sort_key("avg_rating"))
    ranked = OrderedGroups.of(
        with_sort_key, [], ["best_first", "category"], keep=checkpoint
    )
    return ranked.with_position("rank").rows.selectExpr(
        "category", "int(rank) AS rank", "listings", "avg_rating"
    )


def get_top_videos_per_category(videos: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(category, rank, video_id, rating)`` for each category's top ``k`` videos.

    Videos are deduplicated within each category, keeping the highest rating.
    """
    exploded = explode_values(
        videos, "categories", CATEGORY_SEPARATOR, "category", trimmed=True
    )
    ratings = exploded.groupBy("category", "video_id").agg(
        F.max("rating").alias("rating")
    )
    ranked = top_k_per_group(ratings, ["category"], [F.desc("rating"), "video_id"], k)
    return ranked.select("category", "rank", "video_id", "rating")
