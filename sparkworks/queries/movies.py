"""Queries on ``movie_lines``."""

from pyspark.sql import DataFrame, SparkSession

from sparkworks.analytics import movies
from sparkworks.jobs.media import count_genres
from sparkworks.plans.staging import scratch_path
from sparkworks.queries import sql
from sparkworks.queries.tables import load_records, table_path

TABLE = "movie_lines"

_LISTINGS = f"""listings AS MATERIALIZED (
    SELECT movie, f[2] AS title, unnest({sql.packed("f[3]")}) AS genre
    FROM (SELECT row_number() OVER () AS movie, string_split(line, '::') AS f FROM movie_lines)
)"""


def genre_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per genre and write the counts."""
    return count_genres(
        spark, table_path(data_dir, TABLE), scratch_path(spark, "genres")
    )


GENRE_COUNT_SQL = (
    f"WITH {_LISTINGS} SELECT genre, count(*) AS count FROM listings GROUP BY genre"
)


def genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies in which each pair of genres co-occurs."""
    return movies.count_genre_pairs(load_records(spark, data_dir, TABLE))


GENRE_PAIRS_SQL = f"""
WITH {_LISTINGS},
once AS (
    SELECT movie, genre, count(*) OVER (PARTITION BY genre) AS listed
    FROM listings GROUP BY movie, genre
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies,
       count(*) / (a.listed + b.listed - count(*)) AS overlap
FROM once a JOIN once b ON a.movie = b.movie AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.listed, b.listed
"""


def top_genres_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent genres per release year."""
    return movies.get_top_genres_per_year(load_records(spark, data_dir, TABLE))


TOP_GENRES_PER_YEAR_SQL = rf"""
WITH {_LISTINGS},
dated AS (
    SELECT TRY_CAST(regexp_extract({sql.trim("title")}, '\(([0-9]{{4}})\)$', 1) AS INTEGER) AS year,
           genre
    FROM listings
)
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, genre))::INTEGER AS rank,
       genre, count(*) AS count
FROM dated WHERE year IS NOT NULL GROUP BY year, genre QUALIFY rank <= 3
"""
