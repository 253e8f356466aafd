"""Preflight checks and record validation setup shared by jobs."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from sparkworks import filesystem
from sparkworks.sources.records import OnError, RecordValidator, screening
from sparkworks.sources.sinks import SaveMode, check_writable

QUARANTINE_SUFFIX = "_quarantine"


def check_output(
    spark: SparkSession, inputs: Sequence[str], output: str, mode: SaveMode
) -> None:
    """Fail fast if ``output`` is not writable or overlaps an input."""
    check_no_path_overlap(spark, inputs, output)
    check_writable(spark, output, mode)


def get_quarantine_path(output: str) -> str:
    """Return the quarantine path for malformed lines, given a job's output path."""
    return output.rstrip("/") + QUARANTINE_SUFFIX


def open_validator(
    spark: SparkSession, inputs: Sequence[str], output: str, on_error: OnError
) -> AbstractContextManager[RecordValidator]:
    """Open a job's record validator, with the quarantine path next to its output."""
    if on_error == "quarantine":
        check_no_path_overlap(spark, inputs, get_quarantine_path(output))
    return screening(spark, on_error, get_quarantine_path(output))


def open_validated_job(
    spark: SparkSession, inputs: Sequence[str], output: str, on_error: OnError
) -> AbstractContextManager[RecordValidator]:
    """Check that ``output`` can be overwritten, then call :func:`open_validator`."""
    check_output(spark, inputs, output, "overwrite")
    return open_validator(spark, inputs, output, on_error)


def check_no_path_overlap(
    spark: SparkSession, inputs: Sequence[str], output: str
) -> None:
    """Raise if ``output`` contains an input, or is nested in one and would be read back with it."""
    output_prefix = filesystem.join(filesystem.qualify_path(spark, output), "")
    for path in inputs:
        input_prefix = filesystem.join(filesystem.qualify_path(spark, path), "")
        if input_prefix.startswith(output_prefix):
            raise ValueError(f"the output {output} would replace the input {path}")
        if output_prefix.startswith(input_prefix):
            raise ValueError(
                f"the output {output} would become part of the input {path}"
            )
