"""Batch jobs for employee exports."""

from pyspark.sql import DataFrame, SparkSession

from sparkworks.analytics.employees import (
    HIGH_SALARY_THRESHOLD,
    RECORD_COLUMNS,
    high_earners,
    top_paid,
)
from sparkworks.jobs.guard import open_validated_job
from sparkworks.operators.ranking import sort_by_rank_desc
from sparkworks.plans.staging import checkpoint
from sparkworks.sources.layouts import EMPLOYEE, EMPLOYEE_ANY_ID
from sparkworks.sources.lines import read_lines
from sparkworks.sources.records import OnError
from sparkworks.sources.sinks import concat_columns, write_kv, write_records


def select_salaries(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    threshold: int = HIGH_SALARY_THRESHOLD,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Write ``emp_id|salary<TAB>`` for every record with a salary at or above the threshold.

    Lines with too few fields are skipped. No shuffle is required.
    """
    with open_validated_job(spark, [input_path], output_path, on_error) as validator:
        records = validator.records(
            read_lines(spark, input_path), EMPLOYEE_ANY_ID, skip_short=True
        )
        high_salaries = high_earners(records, threshold).select("emp_id", "salary")
        write_kv(
            high_salaries, output_path, [concat_columns(high_salaries.columns, "|")], []
        )
    return high_salaries


def find_top_paid(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = 3,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Write the top ``k`` distinct records by salary, in ascending order.

    Each line has the format ``emp_id|dept_id|salary|emp_info``.
    """
    with open_validated_job(spark, [input_path], output_path, on_error) as validator:
        top_k = checkpoint(
            top_paid(validator.records(read_lines(spark, input_path), EMPLOYEE), k)
        )
        write_records(sort_by_rank_desc(top_k), output_path, RECORD_COLUMNS, "|")
    return top_k
