"""Date expressions that are independent of the locale and session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkworks.functions import ColumnOrName

# Labels used in weekday reports, starting on Monday. Note that Thursday is THR.
WEEKDAY_LABELS = ("MON", "TUE", "WED", "THR", "FRI", "SAT", "SUN")

_SECONDS_PER_DAY = 86_400


def weekday_label(weekday: ColumnOrName) -> Column:
    """Return the report label for a weekday number, where 0 is Monday."""
    return F.get(F.lit(list(WEEKDAY_LABELS)), weekday)


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))
