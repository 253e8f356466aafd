"""Reports on employee records. An employee's *current* record is the latest by arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.joins import last_per_key
from sparkworks.operators.ranking import top_k, top_k_per_group
from sparkworks.operators.relational import filter_at_least
from sparkworks.operators.sketches import approx_quantiles
from sparkworks.plans.ordered_groups import OrderedGroups
from sparkworks.sources.lines import ARRIVAL_ORDER

HIGH_SALARY_THRESHOLD = 3_500_000
RECORD_COLUMNS = ("emp_id", "dept_id", "salary", "emp_info")
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def high_earners(
    records: DataFrame, threshold: int = HIGH_SALARY_THRESHOLD
) -> DataFrame:
    """Return all records with a salary of at least ``threshold``, without deduplicating."""
    return filter_at_least(records, "salary", threshold)


def top_paid(records: DataFrame, k: int = 3, distinct: bool = True) -> DataFrame:
    """Return the top ``k`` records by salary with their ``rank``, deduplicated if ``distinct``."""
    order = [F.desc("salary"), "emp_id", "dept_id", "emp_info"]
    return top_k(records.select(*RECORD_COLUMNS), order, k, distinct)


def current_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each employee."""
    return last_per_key(records, ["emp_id"], ARRIVAL_ORDER)


def get_top_paid_current(current: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(rank, emp_id, dept_id, salary)`` for the top earners, given current records."""
    return top_k(
        current.select("emp_id", "dept_id", "salary"), [F.desc("salary"), "emp_id"], k
    )


def can_change_top_paid(records: DataFrame, top_earners: DataFrame, k: int) -> bool:
    """Return whether new records could change a result of :func:`get_top_paid_current`.

    This is only possible if the result has fewer than ``k`` rows, or a new record updates a ranked
    employee or has a salary at or above the lowest ranked salary.
    """
    top_rows = top_earners.take(k)
    if len(top_rows) < k:
        return True
    is_ranked = F.col("emp_id").isin([row.emp_id for row in top_rows])
    meets_cutoff = F.col("salary") >= min(row.salary for row in top_rows)
    return not records.where(is_ranked | meets_cutoff).isEmpty()


def get_top_paid_per_department(records: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(dept_id, rank, emp_id, salary)`` for each department's current top earners."""
    ranked = top_k_per_group(
        _get_current_salaries(records), ["dept_id"], [F.desc("salary"), "emp_id"], k
    )
    return ranked.select("dept_id", "rank", "emp_id", "salary")


def summarize_department_payroll(
    records: DataFrame, threshold: int = HIGH_SALARY_THRESHOLD
) -> DataFrame:
    """Return the headcount, total and mean salary, and number of high earners per department."""
    return (
        _get_current_salaries(records)
        .groupBy("dept_id")
        .agg(
            F.count("*").alias("employees"),
            F.sum("salary").alias("total_salary"),
            F.expr("sum(salary) / count(*) AS avg_salary"),
            F.count_if(F.col("salary") >= threshold).alias("high_earners"),
        )
    )


def estimate_salary_percentiles(records: DataFrame) -> DataFrame:
    """Return ``(dept_id, employees, p10, p50, p90)``, estimated from current salaries."""
    quantiles = approx_quantiles(
        _get_current_salaries(records), ["dept_id"], "salary", PERCENTILES
    )
    return quantiles.withColumnRenamed("count", "employees")


def build_salary_history(records: DataFrame) -> DataFrame:
    """Return each employee's first record and subsequent salary changes, with version numbers."""
    return (
        OrderedGroups.of(records.drop("emp_info"), ["emp_id"], ARRIVAL_ORDER)
        .with_previous("previous_salary", "salary")
        .where(F.expr("salary IS DISTINCT FROM previous_salary"))
        .with_position("version")
        .rows.select("emp_id", "version", "dept_id", "salary", "previous_salary")
    )


def _get_current_salaries(records: DataFrame) -> DataFrame:
    """Return current records, dropping the free-text column first to reduce shuffle size."""
    return current_records(records.drop("emp_info"))
