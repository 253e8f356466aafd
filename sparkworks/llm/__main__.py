"""``python -m sparkworks.llm QUERY DATA_DIR OUTPUT_PATH`` runs one operator and writes Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from sparkworks.jobs.guard import check_output
from sparkworks.llm import queries
from sparkworks.plans.staging import release_scratch
from sparkworks.session import build_session
from sparkworks.sources.sinks import write_table

QUERIES = {
    name: query_fn
    for name, query_fn in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query_fn).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query given on the command line, then clean up its scratch data."""
    parser = argparse.ArgumentParser(
        prog="sparkworks.llm",
        description="\n".join(
            f"{name}\n    {query_fn.__doc__}" for name, query_fn in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="query")
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and the other tables"
    )
    parser.add_argument("output_path")
    args = parser.parse_args(argv)

    spark = build_session(f"sparkworks {args.query}")
    try:
        check_output(spark, [args.data_dir], args.output_path, "overwrite")
        write_table(QUERIES[args.query](spark, args.data_dir), args.output_path)
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
