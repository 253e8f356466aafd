"""Reports on dispatch records ``(region, trip_date, vehicles, trips)``.

Each function counts every record it is given; :func:`without_redeliveries` removes the copies.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.functions.dates import (
    WEEKDAY_LABELS,
    utc_date,
    week_start,
    weekday_label,
)
from sparkworks.operators.aggregates import sum_by, weekday_totals
from sparkworks.operators.kmeans import assign_clusters
from sparkworks.operators.kmeans_fit import fit_kmeans
from sparkworks.operators.ranking import top_k_per_group
from sparkworks.plans.staging import checkpoint
from sparkworks.sources.lines import LINE_KEY

MEASURES = ("trips", "vehicles")
# A record is late if it arrives more than this many days after its trip date.
GRACE_DAYS = 1


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop redelivered records, which match on all columns including file name and line number."""
    return records.distinct()


def build_weekday_report(records: DataFrame) -> DataFrame:
    """Return ``(region, day, trips, vehicles)`` per region and weekday."""
    return weekday_totals(records, "region", "trip_date", MEASURES)


def build_weekly_report(records: DataFrame) -> DataFrame:
    """Return ``(region, week_start, trips, vehicles, late_reports)`` per Monday-to-Sunday week."""
    is_late = F.datediff(utc_date("landed_at"), "trip_date") > GRACE_DAYS
    return sum_by(
        records.withColumn("late_reports", is_late.cast("bigint")),
        ["region", week_start("trip_date").alias("week_start")],
        [*MEASURES, "late_reports"],
    )


def build_delivery_report(records: DataFrame) -> DataFrame:
    """Return ``(landed_on, reports, redeliveries, late_reports, longest_delay_days)`` per UTC day.

    Unlike the other reports, this needs the input before deduplication to count redeliveries.
    """
    deliveries = records.groupBy(*LINE_KEY, "landed_at", "trip_date").count()
    delay_days = F.datediff(utc_date("landed_at"), "trip_date")
    return deliveries.groupBy(utc_date("landed_at").alias("landed_on")).agg(
        F.count("*").alias("reports"),
        F.sum(F.col("count") - 1).alias("redeliveries"),
        F.count_if(delay_days > GRACE_DAYS).alias("late_reports"),
        F.max(delay_days).alias("longest_delay_days"),
    )


def get_busiest_weekday(records: DataFrame) -> DataFrame:
    """Return each region's weekday with the most trips, breaking ties in Monday-first order."""
    totals = sum_by(
        records, ["region", F.weekday("trip_date").alias("weekday")], MEASURES
    )
    return top_k_per_group(totals, ["region"], [F.desc("trips"), "weekday"], 1).select(
        "region",
        weekday_label("weekday").alias("day"),
        *MEASURES,
        F.try_divide("trips", "vehicles").alias("trips_per_vehicle"),
    )


def running_trips(records: DataFrame) -> DataFrame:
    """Return ``(region, trip_date, trips, running_trips, trips_7d)`` for each day with data.

    Windows run over daily totals, so partition size depends on the date range, not record volume.
    """
    window = Window.partitionBy("region").orderBy("day_number")
    daily_totals = sum_by(records, ["region", "trip_date"], ["trips"])
    return daily_totals.withColumn("day_number", F.unix_date("trip_date")).select(
        *daily_totals.columns,
        F.sum("trips")
        .over(window.rangeBetween(Window.unboundedPreceding, 0))
        .alias("running_trips"),
        F.sum("trips").over(window.rangeBetween(-6, 0)).alias("trips_7d"),
    )


def cluster_regions(records: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Return ``(region, trips, weekend_share, cluster)``, clustered by weekday trip distribution.

    The features are each weekday's share of a region's trips, so total volume has no effect.
    """
    weekday = F.weekday("trip_date")
    weekday_aggs = [
        F.sum(F.when(weekday == day_index, F.col("trips")).otherwise(0)).alias(label)
        for day_index, label in enumerate(WEEKDAY_LABELS)
    ]
    regions = records.groupBy("region").agg(
        F.sum("trips").alias("trips"), *weekday_aggs
    )
    shares_sql = ", ".join(f"{label} / trips" for label in WEEKDAY_LABELS)
    profile_exprs = [
        "(SAT + SUN) / trips AS weekend_share",
        f"array({shares_sql}) AS features",
    ]
    profiles = checkpoint(
        regions.where("trips > 0").selectExpr("region", "trips", *profile_exprs)
    )
    model = fit_kmeans(profiles, k, seed, max_moved=0.01)
    return assign_clusters(profiles, model.centres).drop("features", "distance")
