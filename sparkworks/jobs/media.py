"""Jobs that aggregate movie and video listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.analytics.movies import count_by_genre
from sparkworks.analytics.videos import get_top_categories
from sparkworks.jobs.guard import open_validated_job
from sparkworks.operators.ranking import sort_by_rank_desc
from sparkworks.plans.staging import checkpoint
from sparkworks.sources.layouts import MOVIE, VIDEO
from sparkworks.sources.lines import read_lines
from sparkworks.sources.records import OnError
from sparkworks.sources.sinks import write_kv, write_records


def count_genres(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    sort: bool = False,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Count movies per genre and write ``genre<TAB>count`` lines."""
    with open_validated_job(spark, [input_path], output_path, on_error) as validator:
        counts = checkpoint(
            count_by_genre(validator.records(read_lines(spark, input_path), MOVIE))
        )
        write_kv(counts, output_path, ["genre"], ["count"], sort=sort)
    return counts


def find_top_categories(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = 2,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Write the top ``k`` video categories by mean rating as ``category mean`` lines, ascending.

    Means are written with four decimal places, rounded half up.
    """
    with open_validated_job(spark, [input_path], output_path, on_error) as validator:
        top_k = checkpoint(
            get_top_categories(
                validator.records(read_lines(spark, input_path), VIDEO), k
            )
        )
        formatted_mean = F.format_string("%.4f", "avg_rating")
        write_records(
            sort_by_rank_desc(top_k), output_path, ["category", formatted_mean], " "
        )
    return top_k
