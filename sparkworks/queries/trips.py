"""Queries on ``trip_lines``."""

from pyspark.sql import DataFrame, SparkSession

from sparkworks.analytics import trips
from sparkworks.jobs.incremental import DailyTripTable
from sparkworks.jobs.trips import load_trips, total_trips_by_weekday
from sparkworks.plans.staging import scratch_path
from sparkworks.queries import sql
from sparkworks.queries.tables import load_feed, load_lines, load_records, table_path
from sparkworks.sources.batches import split_by_range
from sparkworks.streaming.jobs import stream_weekday_trips, stream_weekly_trips

TABLE = "trip_lines"

_RECORDS = f"""parsed AS (
    SELECT file_name, line_no, make_timestamp(epoch_us(landed_at))::DATE AS landed_on,
           len(f) AS fields, f[1] AS region, {sql.date("f[2]")} AS trip_date,
           {sql.integer("f[3]")} AS vehicles, {sql.integer("f[4]")} AS trips
    FROM (SELECT *, {sql.split_positional("line", ",")} AS f FROM trip_lines)
),
delivered AS (
    SELECT *, ['MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT', 'SUN'][isodow(trip_date)] AS day
    FROM parsed WHERE trip_date IS NOT NULL AND vehicles IS NOT NULL AND trips IS NOT NULL
),
once AS (SELECT DISTINCT ON (file_name, line_no) * FROM delivered)"""
_SUMS = "sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles"


def weekday_trip_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trip and vehicle totals per region and weekday, without deduplicating the input."""
    return total_trips_by_weekday(
        spark, table_path(data_dir, TABLE), scratch_path(spark, "report")
    )


WEEKDAY_TOTALS_SQL = (
    f"WITH {_RECORDS} SELECT region, day, {_SUMS} FROM delivered GROUP BY ALL"
)


def stream_weekday_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of trips by region and weekday, deduplicating redelivered lines."""
    feed = load_feed(spark, data_dir, TABLE)
    return stream_weekday_trips(spark, feed, scratch_path(spark, "weekdays")).wait()


WEEKDAY_TOTALS_DEDUPLICATED_SQL = (
    f"WITH {_RECORDS} SELECT region, day, {_SUMS} FROM once GROUP BY ALL"
)


def stream_weekly_trip_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trips per region and calendar week from a stream with late-arriving records."""
    feed = load_feed(spark, data_dir, TABLE)
    return stream_weekly_trips(spark, feed, scratch_path(spark, "weeks")).wait()


WEEKLY_TOTALS_SQL = f"""
WITH {_RECORDS}
SELECT region, date_trunc('week', trip_date)::DATE AS week_start, {_SUMS},
       count(*) FILTER (landed_on - trip_date > 1) AS late_reports
FROM once GROUP BY ALL
"""


def trip_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lines into a typed table, quarantine malformed ones, and return each line's status."""
    return load_trips(spark, table_path(data_dir, TABLE), scratch_path(spark, "trips"))


TRIP_LINE_STATUS_SQL = f"""
WITH {_RECORDS}
SELECT file_name, line_no, 'ok' AS status, region, trip_date, vehicles, trips FROM once
UNION ALL
SELECT DISTINCT file_name, line_no,
       CASE WHEN coalesce(fields, 0) < 4 THEN 'too_short'
            WHEN trip_date IS NULL THEN 'bad_date' ELSE 'bad_number' END,
       NULL, NULL, NULL, NULL
FROM parsed ANTI JOIN once USING (file_name, line_no)
"""


def daily_trip_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches in arrival order into the table of daily totals per region."""
    batches = split_by_range(load_lines(spark, data_dir, TABLE), "landed_at", 3)
    return DailyTripTable(spark, scratch_path(spark, "days")).apply(*batches)


DAILY_TOTALS_SQL = f"""
WITH {_RECORDS} SELECT region, trip_date, count(*) AS reports, {_SUMS} FROM once GROUP BY ALL
"""


def trip_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and late record counts and the maximum delay per arrival date."""
    return trips.build_delivery_report(load_records(spark, data_dir, TABLE))


DELIVERY_REPORT_SQL = f"""
WITH {_RECORDS}
SELECT landed_on, count(DISTINCT (file_name, line_no)) AS reports,
       count(*) - reports AS redeliveries,
       count(DISTINCT (file_name, line_no)) FILTER (landed_on - trip_date > 1) AS late_reports,
       max(landed_on - trip_date)::INTEGER AS longest_delay_days
FROM delivered GROUP BY landed_on
"""


def busiest_weekday_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's busiest weekday and its trips per vehicle."""
    return trips.get_busiest_weekday(_load_deduplicated_trips(spark, data_dir))


BUSIEST_WEEKDAY_SQL = f"""
WITH {_RECORDS},
totals AS (SELECT region, day, isodow(trip_date) AS weekday, {_SUMS} FROM once GROUP BY ALL)
SELECT region, day, trips, vehicles, trips / nullif(vehicles, 0) AS trips_per_vehicle
FROM totals QUALIFY row_number() OVER (PARTITION BY region ORDER BY trips DESC, weekday) = 1
"""


def region_running_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative and rolling seven-day trip totals per region."""
    return trips.running_trips(_load_deduplicated_trips(spark, data_dir))


RUNNING_TRIPS_SQL = f"""
SELECT region, trip_date, trips,
       (sum(trips) OVER (PARTITION BY region ORDER BY trip_date))::BIGINT AS running_trips,
       (sum(trips) OVER (PARTITION BY region ORDER BY trip_date
                         RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS trips_7d
FROM ({DAILY_TOTALS_SQL})
"""


def region_weekday_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regions into three clusters by their day-of-week demand profile."""
    return trips.cluster_regions(_load_deduplicated_trips(spark, data_dir))


def _load_deduplicated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.deduplicate_records(
        load_records(spark, data_dir, TABLE).drop("landed_at")
    )
