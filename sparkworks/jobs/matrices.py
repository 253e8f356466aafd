"""Jobs for directories of sparse matrices, one ``i j v`` cell per line. Short lines are skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.jobs.guard import open_validated_job
from sparkworks.operators.matrix import CELL, matrix_add, matrix_multiply
from sparkworks.sources.layouts import MATRIX_CELL
from sparkworks.sources.lines import read_lines
from sparkworks.sources.records import OnError
from sparkworks.sources.sinks import write_kv

LEFT_FILE, RIGHT_FILE = "matrix_a", "matrix_b"


def add_matrices(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    sort: bool = False,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Add all matrices in a directory element-wise and write ``i,j<TAB>v`` lines."""
    with open_validated_job(spark, [input_path], output_path, on_error) as validator:
        cells = validator.records(
            read_lines(spark, input_path), MATRIX_CELL, skip_short=True
        )
        return _write_matrix_output(matrix_add(cells), output_path, sort)


def multiply_matrices(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    left_file: str = LEFT_FILE,
    right_file: str = RIGHT_FILE,
    sort: bool = False,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Multiply two matrices, selected by exact file name, and write ``i,j<TAB>v`` lines."""
    file_name = F.col("file_name")
    with open_validated_job(spark, [input_path], output_path, on_error) as validator:
        lines = read_lines(
            spark, input_path, files=file_name.isin(left_file, right_file)
        )
        cells = validator.records(lines, MATRIX_CELL, skip_short=True)
        left = cells.where(file_name == left_file)
        right = cells.where(file_name == right_file)
        return _write_matrix_output(matrix_multiply(left, right), output_path, sort)


def _write_matrix_output(matrix: DataFrame, output_path: str, sort: bool) -> DataFrame:
    """Write the matrix and read it back from the output, to avoid storing a second copy."""
    write_kv(matrix, output_path, ["i", "j"], ["v"], sort=sort)
    fields = F.split("value", "[,\t]")
    columns = (
        fields[index].cast("bigint").alias(name) for index, name in enumerate(CELL)
    )
    return matrix.sparkSession.read.text(output_path).select(*columns)
