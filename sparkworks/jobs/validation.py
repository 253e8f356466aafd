"""Validate inputs against their record layouts before running other jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sparkworks.analytics.quality import find_rejected_lines, build_validation_report
from sparkworks.jobs.guard import check_output, get_quarantine_path
from sparkworks.sources import layouts
from sparkworks.sources.lines import read_lines
from sparkworks.sources.sinks import write_table

INPUT_LAYOUTS = {
    "employee_lines": layouts.EMPLOYEE,
    "product_lines": layouts.PRODUCT,
    "code_lines": layouts.CODE,
    "movie_lines": layouts.MOVIE,
    "video_lines": layouts.VIDEO,
    "trip_lines": layouts.TRIP,
    "matrix_lines": layouts.MATRIX_CELL,
    "link_lines": layouts.ADJACENCY,
    "point_lines": layouts.POINT,
}


def validate_inputs(
    spark: SparkSession, inputs: Mapping[str, str], report_path: str
) -> DataFrame:
    """Write a Parquet report of the valid and malformed lines in each input file.

    ``inputs`` maps input types, such as ``trip_lines``, to their paths. Each rejected line is
    written to ``<report_path>_quarantine`` with its table, file and rejection reason.
    """
    if not inputs or inputs.keys() - INPUT_LAYOUTS.keys():
        raise ValueError(
            f"inputs must be some of {list(INPUT_LAYOUTS)}, not {list(inputs)}"
        )
    for output_path in (report_path, get_quarantine_path(report_path)):
        check_output(spark, list(inputs.values()), output_path, "overwrite")
    lines_by_input = {name: read_lines(spark, path) for name, path in inputs.items()}
    rejected = write_table(
        find_rejected_lines(lines_by_input, INPUT_LAYOUTS),
        get_quarantine_path(report_path),
    )
    return write_table(build_validation_report(lines_by_input, rejected), report_path)
