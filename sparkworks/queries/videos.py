"""Queries on ``video_lines``."""

from pyspark.sql import DataFrame, SparkSession

from sparkworks.analytics import videos
from sparkworks.jobs.media import find_top_categories
from sparkworks.plans.staging import scratch_path
from sparkworks.queries import sql
from sparkworks.queries.tables import load_feed, load_records, table_path
from sparkworks.streaming.jobs import stream_category_ranking

TABLE = "video_lines"

_LISTINGS = f"""listings AS (
    SELECT video_id, {sql.trim("piece")} AS category, rating
    FROM (SELECT f[1] AS video_id, unnest({sql.packed("f[4]", "&")}) AS piece,
                 {sql.number(sql.trim("f[7]"))} AS rating
          FROM (SELECT string_split(line, '|') AS f FROM video_lines))
    WHERE rating IS NOT NULL
)"""


def category_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per video category."""
    return videos.aggregate_category_ratings(load_records(spark, data_dir, TABLE))


CATEGORY_RATINGS_SQL = f"""
WITH {_LISTINGS}
SELECT category, count(*) AS listings, avg(rating) AS avg_rating FROM listings GROUP BY category
"""


def stream_top_rated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by mean rating from a stream of videos."""
    feed = load_feed(spark, data_dir, TABLE)
    return stream_category_ranking(spark, feed, scratch_path(spark, "ranking")).wait()


CATEGORY_RANKING_SQL = f"""
SELECT category,
       (row_number() OVER (ORDER BY round(avg_rating, 9) DESC, category))::INTEGER AS rank,
       listings, avg_rating
FROM ({CATEGORY_RATINGS_SQL})
"""


def top_rated_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top two categories by mean rating and write the result."""
    return find_top_categories(
        spark, table_path(data_dir, TABLE), scratch_path(spark, "best")
    )


TOP_CATEGORIES_SQL = f"""
SELECT rank, category, avg_rating FROM ({CATEGORY_RANKING_SQL}) WHERE rank <= 2
"""


def top_videos_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-rated videos per category."""
    return videos.get_top_videos_per_category(load_records(spark, data_dir, TABLE))


TOP_VIDEOS_SQL = f"""
WITH {_LISTINGS}
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY rating DESC, video_id))::INTEGER AS rank,
       video_id, rating
FROM (SELECT category, video_id, max(rating) AS rating FROM listings GROUP BY category, video_id)
QUALIFY rank <= 3
"""
