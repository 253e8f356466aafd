"""Data quality checks for all record tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sparkworks.jobs.validation import INPUT_LAYOUTS, validate_inputs
from sparkworks.plans.staging import scratch_path
from sparkworks.queries import sql
from sparkworks.queries.tables import table_path


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every input file against its record layout and write the rejected lines."""
    input_paths = {table: table_path(data_dir, table) for table in INPUT_LAYOUTS}
    return validate_inputs(spark, input_paths, scratch_path(spark, "report"))


def _check_sql(table: str, fields_expr: str, min_fields: int, *value_exprs: str) -> str:
    any_null = " OR ".join(f"{expr} IS NULL" for expr in value_exprs) or "false"
    return f"""
    SELECT '{table}' AS table_name, file_name,
           coalesce(array_to_string(f[{min_fields}:], ''), '') = '' AS short, {any_null} AS bad
    FROM (SELECT file_name, {fields_expr} AS f FROM {table})"""


_PACKED = sql.packed("line")
_WORDS = sql.words("line")
_INTEGERS = [sql.integer(f"f[{position}]") for position in (1, 2, 3, 4)]
_CHECKS = [
    _check_sql(
        "employee_lines",
        _PACKED,
        4,
        *(sql.integer(sql.trim(f"f[{n}]")) for n in (1, 3)),
    ),
    _check_sql("product_lines", _PACKED, 3),
    _check_sql("code_lines", _PACKED, 2),
    _check_sql("movie_lines", "string_split(line, '::')", 3),
    _check_sql(
        "video_lines", "string_split(line, '|')", 7, sql.number(sql.trim("f[7]"))
    ),
    _check_sql(
        "trip_lines", "string_split(line, ',')", 4, sql.date("f[2]"), *_INTEGERS[2:]
    ),
    _check_sql("matrix_lines", _WORDS, 3, *_INTEGERS[:3]),
    _check_sql(
        "link_lines",
        _WORDS,
        1,
        f"nullif(list_count(list_transform(f, lambda t: {sql.integer('t')})) < len(f), true)",
    ),
    _check_sql("point_lines", _WORDS, 2, sql.number("f[1]"), sql.number("f[2]")),
]

VALIDATION_REPORT_SQL = f"""
SELECT table_name, file_name, count(*) AS lines, count(*) FILTER (NOT short AND NOT bad) AS valid,
       count(*) FILTER (short) AS too_short, count(*) FILTER (NOT short AND bad) AS bad_value
FROM ({" UNION ALL ".join(_CHECKS)})
GROUP BY table_name, file_name
"""
