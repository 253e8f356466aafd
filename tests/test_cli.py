import pytest

from sparkworks.cli import COMMANDS, find_queries, main
from tests.support import read_output_lines, write_folder

pytestmark = pytest.mark.usefixtures("spark")


def test_every_command_has_help(capsys):
    for job in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([job.__name__.replace("_", "-"), "--help"])
        assert "usage: sparkworks" in capsys.readouterr().out


def test_query_help_includes_each_query_docstring(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n      {query.__doc__}" in help_text
        for name, query in find_queries().items()
    )


def test_options_are_passed_to_job(tmp_path):
    input_path = write_folder(tmp_path / "in", {"points": "0 0\n2 2\n9 9\n"})
    output_path = str(tmp_path / "out")
    main(
        [
            "cluster-points",
            input_path,
            output_path,
            "--start",
            "[[0, 0], [8, 8]]",
            "--iterations",
            "1",
        ]
    )
    assert read_output_lines(output_path) == ["0\t1.0 1.0", "1\t9.0 9.0"]


def test_existing_output_path_exits_with_error_message(tmp_path):
    input_path = write_folder(tmp_path / "in", {"a": "x\n"})
    with pytest.raises(SystemExit, match="exists already"):
        main(["count-words", input_path, write_folder(tmp_path / "out", {})])


def test_streaming_job_processes_available_data_and_stops(spark, tmp_path):
    input_path = write_folder(tmp_path / "in", {"staff": "1|d|9|x\n2|d|1|x\n"})
    output_path = str(tmp_path / "out")
    main(
        [
            "stream-high-salaries",
            input_path,
            output_path,
            "--format",
            "text",
            "--threshold",
            "5",
        ]
    )
    assert spark.read.parquet(f"{output_path}/selected").select("emp_id").collect() == [
        ("1",)
    ]


def test_named_query_writes_parquet_output(spark, data_dir, tmp_path):
    main(
        [
            "query",
            "top_paid_keeping_repeats",
            data_dir,
            "--output-path",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
