"""Column expressions and Arrow kernels for processing rows within a task."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column`` if needed, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value
