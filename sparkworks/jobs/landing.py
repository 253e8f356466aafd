"""Jobs that ingest text files into a Parquet line table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkworks.jobs.guard import check_output
from sparkworks.session import derived_session
from sparkworks.sources.lines import LINE_SCHEMA, read_lines
from sparkworks.sources.sinks import write_table
from sparkworks.sources.text_files import (
    check_no_hidden_files,
    uncompressed_file_name,
    read_numbered_text,
)

_STRICT_READ_CONF = {
    "spark.sql.files.ignoreCorruptFiles": "false",
    "spark.sql.files.ignoreMissingFiles": "false",
}


def land_text(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Number the lines of text files and append them to a Parquet line table.

    Downstream jobs can reuse the line numbers, and the table can serve as a streaming source.
    """
    lines = read_lines(spark, input_path, numbered=True)
    return write_table(lines.to(StructType.fromDDL(LINE_SCHEMA)), table_path, "append")


def load_text_folder(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Recursively load a directory of text files into a line table with byte offsets.

    Gzipped files are decompressed and recorded without the ``.gz`` suffix. The job fails before
    modifying the output if a file is unreadable or has a name that Spark treats as hidden.
    """
    check_output(spark, [input_path], output_path, "overwrite")
    check_no_hidden_files(spark, input_path)
    lines = read_numbered_text(derived_session(spark, _STRICT_READ_CONF), input_path)
    columns = ["line_no", "byte_offset", "line", "line_end", "landed_at"]
    table = write_table(
        lines.select(uncompressed_file_name().alias("file_name"), *columns), output_path
    )
    return spark.read.schema(table.schema).parquet(output_path)
