"""Command-line interface. Each job is a subcommand with arguments taken from its signature."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from sparkworks import queries
from sparkworks.jobs import (
    corpus,
    employees,
    incremental,
    landing,
    links,
    matrices,
    media,
    points,
    products,
    trips,
    validation,
)
from sparkworks.jobs.guard import check_output
from sparkworks.operators.kmeans import Centres
from sparkworks.plans.staging import release_scratch
from sparkworks.session import build_session
from sparkworks.sources.sinks import write_table
from sparkworks.streaming import jobs as streams
from sparkworks.streaming.feed import Feed, FeedFormat
from sparkworks.streaming.outputs import RunningJob

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions in ``sparkworks.queries``, by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            parameter_names = list(inspect.signature(function).parameters)
            if parameter_names == ["spark", "data_dir"] and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


def query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> None:
    """Run a named query on a data directory and show the first rows or write all as Parquet."""
    queries_by_name = find_queries()
    if name not in queries_by_name:
        raise ValueError(f"no query is called {name}; 'query --help' lists them")
    if output_path:
        check_output(spark, [data_dir], output_path, "overwrite")
        write_table(queries_by_name[name](spark, data_dir), output_path)
    else:
        queries_by_name[name](spark, data_dir).show()


COMMANDS = (
    corpus.count_words,
    corpus.count_space_pieces,
    corpus.publish_dictionary,
    corpus.build_inverted_index,
    corpus.build_postings_table,
    media.count_genres,
    media.find_top_categories,
    employees.select_salaries,
    employees.find_top_paid,
    products.name_products,
    products.name_products_in_folder,
    products.name_products_in_code_order,
    products.write_all_joins,
    trips.total_trips_by_weekday,
    trips.load_trips,
    matrices.add_matrices,
    matrices.multiply_matrices,
    links.rank_pages,
    links.rank_pages_resumably,
    points.cluster_points,
    points.fit_centres,
    points.label_points,
    validation.validate_inputs,
    landing.land_text,
    landing.load_text_folder,
    incremental.upsert_employees,
    incremental.upsert_codes,
    incremental.merge_daily_trips,
    incremental.merge_word_index,
    incremental.list_superseded,
    streams.stream_word_counts,
    streams.stream_weekday_trips,
    streams.stream_weekly_trips,
    streams.stream_high_salaries,
    streams.stream_top_paid,
    streams.stream_named_products,
    streams.stream_category_ranking,
    streams.stream_matrix_increments,
    streams.stream_cluster_drift,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(
        prog="sparkworks", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if job is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line, then clean up its scratch data."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    if "feed" in arguments:
        options = {
            name: arguments.pop(name)
            for name in ("format", "files_per_batch", "interval")
        }
        arguments["feed"] = Feed(arguments["feed"], **options)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sparkworks").setLevel(logging.INFO)
    spark = build_session(f"sparkworks {_to_kebab_case(job.__name__)}")
    try:
        result = job(spark, **arguments)
        if isinstance(result, RunningJob):
            result.wait()
    except (FileExistsError, ValueError) as error:
        raise SystemExit(f"sparkworks: {error}") from error
    finally:
        release_scratch(spark)


def _format_query_list() -> str:
    entries = (
        f"  {name}\n      {inspect.getdoc(func)}"
        for name, func in find_queries().items()
    )
    return "\n".join(["queries:", *entries])


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is Feed:
        parser.add_argument("feed", help="the folder into which files land")
        parser.add_argument(
            "--format", choices=get_args(FeedFormat), default=Feed.format
        )
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--interval", help="keep running, with a batch every '1 minute', say"
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(
            parameter.name, **_get_argparse_options(parameter.annotation)
        )
    else:
        options = {
            "help": "default: %(default)s",
            **_get_argparse_options(parameter.annotation),
        }
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}", default=parameter.default, **options
        )


def _get_argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation in (int, float):
        return {"type": annotation}
    if annotation == str | list[str]:
        return {"nargs": "+"}
    if annotation == Centres | None:
        return {
            "type": _centres,
            "help": "a JSON list of points, such as '[[0, 0], [4, 4]]'",
        }
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "help": "a JSON object"}
    return {}


def _centres(text: str) -> Centres:
    return {
        index: tuple(map(float, coords))
        for index, coords in enumerate(json.loads(text))
    }


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
