"""Queries on ``employee_lines``."""

from pyspark.sql import DataFrame, SparkSession

from sparkworks.analytics import employees
from sparkworks.jobs.employees import find_top_paid, select_salaries
from sparkworks.jobs.incremental import EmployeeTable
from sparkworks.plans.staging import scratch_path
from sparkworks.queries import sql
from sparkworks.queries.tables import load_feed, load_lines, load_records, table_path
from sparkworks.sources.batches import split_by_range
from sparkworks.streaming.jobs import stream_high_salaries, stream_top_paid

TABLE = "employee_lines"

_RECORDS = f"""any_id AS (
    SELECT file_name, line_no, landed_at,
           {sql.trim("f[1]")} AS id_text, {sql.trim("f[2]")} AS dept_id,
           {sql.integer(sql.trim("f[3]"))} AS salary, {sql.trim("f[4]")} AS emp_info
    FROM (SELECT *, {sql.packed("line")} AS f FROM employee_lines)
    WHERE len(f) >= 4 AND salary IS NOT NULL
),
records AS (SELECT *, {sql.integer("id_text")} AS emp_id FROM any_id WHERE emp_id IS NOT NULL),
latest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (
        PARTITION BY emp_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
)"""


def salary_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ID and salary of every record at or above the salary threshold."""
    return select_salaries(
        spark, table_path(data_dir, TABLE), scratch_path(spark, "selected")
    )


HIGH_SALARIES_SQL = f"""
WITH {_RECORDS} SELECT id_text AS emp_id, salary FROM any_id WHERE salary >= 3500000
"""


def stream_salary_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter a stream for high-salary records with exactly-once semantics."""
    feed = load_feed(spark, data_dir, TABLE)
    return stream_high_salaries(spark, feed, scratch_path(spark, "selection")).wait()


HIGH_SALARY_LINES_SQL = f"""
WITH {_RECORDS}
SELECT file_name, line_no, id_text AS emp_id, salary FROM any_id WHERE salary >= 3500000
"""


def _top_paid_sql(quantifier: str) -> str:
    return f"""
WITH {_RECORDS}
SELECT (row_number() OVER (ORDER BY salary DESC, emp_id, dept_id, emp_info))::INTEGER AS rank, *
FROM (SELECT {quantifier} emp_id, dept_id, salary, emp_info FROM records) QUALIFY rank <= 3
"""


def top_paid_employees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three distinct records by salary and write all their fields."""
    return find_top_paid(
        spark, table_path(data_dir, TABLE), scratch_path(spark, "top_paid")
    )


TOP_PAID_DISTINCT_SQL = _top_paid_sql("DISTINCT")


def top_paid_keeping_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three records by salary without deduplicating."""
    return employees.top_paid(load_records(spark, data_dir, TABLE), distinct=False)


TOP_PAID_WITH_REPEATS_SQL = _top_paid_sql("ALL")


def stream_top_paid_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three employees with the highest current salary, from a stream of records."""
    feed = load_feed(spark, data_dir, TABLE)
    return stream_top_paid(spark, feed, scratch_path(spark, "top_paid")).wait()


TOP_PAID_CURRENT_SQL = f"""
WITH {_RECORDS}
SELECT (row_number() OVER (ORDER BY salary DESC, emp_id))::INTEGER AS rank, emp_id, dept_id, salary
FROM latest QUALIFY rank <= 3
"""


def employee_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export files into the table of current employees, batched by file name."""
    batches = split_by_range(load_lines(spark, data_dir, TABLE), "file_name", 2)
    current_df = EmployeeTable(spark, scratch_path(spark, "employees")).apply(*batches)
    return current_df.select(*employees.RECORD_COLUMNS, "file_name")


CURRENT_EMPLOYEES_SQL = f"""
WITH {_RECORDS} SELECT emp_id, dept_id, salary, emp_info, file_name FROM latest
"""


def top_paid_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three employees by current salary in each department."""
    return employees.get_top_paid_per_department(load_records(spark, data_dir, TABLE))


TOP_PAID_PER_DEPARTMENT_SQL = f"""
WITH {_RECORDS}
SELECT dept_id,
       (row_number() OVER (PARTITION BY dept_id ORDER BY salary DESC, emp_id))::INTEGER AS rank,
       emp_id, salary
FROM latest QUALIFY rank <= 3
"""


def department_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headcount, payroll and the number of high earners per department."""
    return employees.summarize_department_payroll(load_records(spark, data_dir, TABLE))


DEPARTMENT_PAYROLL_SQL = f"""
WITH {_RECORDS}
SELECT dept_id, count(*) AS employees, sum(salary)::BIGINT AS total_salary,
       avg(salary) AS avg_salary, count(*) FILTER (salary >= 3500000) AS high_earners
FROM latest GROUP BY dept_id
"""


def salary_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's salary change history in arrival order."""
    return employees.build_salary_history(load_records(spark, data_dir, TABLE))


SALARY_HISTORY_SQL = f"""
WITH {_RECORDS},
changes AS (
    SELECT *, lag(salary) OVER (PARTITION BY emp_id ORDER BY landed_at, file_name, line_no)
              AS previous_salary
    FROM records QUALIFY salary IS DISTINCT FROM previous_salary
)
SELECT emp_id,
       row_number() OVER (PARTITION BY emp_id ORDER BY landed_at, file_name, line_no) AS version,
       dept_id, salary, previous_salary
FROM changes
"""


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per department to help choose a threshold."""
    return employees.estimate_salary_percentiles(load_records(spark, data_dir, TABLE))
