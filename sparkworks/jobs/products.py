"""Jobs that join products with a lookup table of category codes."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.analytics.products import with_category_names
from sparkworks.jobs.guard import check_output, open_validator, open_validated_job
from sparkworks.operators.joins import JoinType, Strategy, all_joins
from sparkworks.operators.relational import secondary_sort
from sparkworks.plans.concurrency import run_concurrently
from sparkworks.sources.layouts import CODE, POSITIONAL_CODE, PRODUCT, TYPED_PRODUCT
from sparkworks.sources.lines import read_lines, read_relations
from sparkworks.sources.records import OnError, RecordValidator
from sparkworks.sources.sinks import NULL_TEXT, write_records, write_tuples

# In a shared directory, file names containing this marker are product files; the rest are code files.
PRODUCT_FILE_MARKER = "relation_a"
# Suffix appended to the output prefix for each join type.
JOIN_SUFFIXES: Mapping[JoinType, str] = {
    "inner": "_join",
    "left": "_leftOuterJoin",
    "right": "_rightOuterJoin",
    "full": "_fullOuterJoin",
}
_NAMED_PRODUCT_COLUMNS = ("id", "price", "name")


def name_products(
    spark: SparkSession,
    product_path: str,
    code_path: str,
    output_path: str,
    strategy: Strategy = "broadcast",
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Join products with a separate category code file and write ``id<TAB>price<TAB>name`` lines.

    Products with an unmatched code get the name ``null``.
    """
    with open_validated_job(
        spark, [product_path, code_path], output_path, on_error
    ) as validator:
        products = validator.records(read_lines(spark, product_path), PRODUCT)
        codes = validator.records(read_lines(spark, code_path, numbered=True), CODE)
        enriched = with_category_names(products, codes, NULL_TEXT, strategy).select(
            *_NAMED_PRODUCT_COLUMNS
        )
        write_records(enriched, output_path, _NAMED_PRODUCT_COLUMNS, "\t")
    return enriched


def name_products_in_folder(
    spark: SparkSession,
    input_path: str | list[str],
    output_path: str,
    strategy: Strategy = "broadcast",
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Join products and codes from a shared directory and write ``id<TAB>price<TAB>name`` lines.

    Files are classified by name, and multiple paths are treated as one directory. Products with an
    unmatched code get an empty name.
    """
    input_paths = [input_path] if isinstance(input_path, str) else input_path
    with open_validated_job(spark, input_paths, output_path, on_error) as validator:
        enriched = _read_named_products(spark, input_paths, validator, strategy).select(
            *_NAMED_PRODUCT_COLUMNS
        )
        write_records(enriched, output_path, _NAMED_PRODUCT_COLUMNS, "\t")
    return enriched


def name_products_in_code_order(
    spark: SparkSession,
    input_path: str | list[str],
    output_path: str,
    across_files: bool = False,
    strategy: Strategy = "broadcast",
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Join products and codes from a shared directory and write each output file sorted by code.

    Rows are sorted within partitions. With ``across_files``, an extra shuffle sorts them globally.
    In both modes, a heavily skewed code is spread over many files.
    """
    input_paths = [input_path] if isinstance(input_path, str) else input_path
    with open_validated_job(spark, input_paths, output_path, on_error) as validator:
        enriched = _read_named_products(spark, input_paths, validator, strategy).select(
            "code", *_NAMED_PRODUCT_COLUMNS
        )
        if across_files:
            sorted_products = secondary_sort(enriched, ["code"], ["id", "price"])
        else:
            sorted_products = enriched.sortWithinPartitions("code")
        write_records(sorted_products, output_path, _NAMED_PRODUCT_COLUMNS, "\t")
    return enriched


def write_all_joins(
    spark: SparkSession,
    product_path: str,
    code_path: str,
    output_prefix: str,
    mark_optional: bool = False,
    on_error: OnError = "quarantine",
) -> dict[JoinType, DataFrame]:
    """Write the inner, left, right and full joins as ``(code,(product,name))`` lines.

    All four outputs are derived from a single join, and the job fails if any of them already
    exists. An unmatched side is written as ``null``. With ``mark_optional``, each nullable side is
    written as ``Optional[...]`` or ``Optional.empty`` instead, which distinguishes a missing name
    from the literal name ``null``.
    """
    output_paths = {
        how: output_prefix + suffix for how, suffix in JOIN_SUFFIXES.items()
    }
    for output_path in output_paths.values():
        check_output(spark, [product_path, code_path], output_path, "errorifexists")

    with open_validator(
        spark, [product_path, code_path], output_prefix, on_error
    ) as validator:
        products = validator.stored_records(
            read_lines(spark, product_path), TYPED_PRODUCT
        )
        codes = validator.records(read_lines(spark, code_path), POSITIONAL_CODE)
        joins = all_joins(products, codes.select(*CODE.columns), "code")
        write_actions = [
            partial(
                write_tuples,
                joins[how],
                path,
                _join_output_fields(how, mark_optional),
                "errorifexists",
            )
            for how, path in output_paths.items()
        ]
        run_concurrently(spark, write_actions)
    return joins


def _read_named_products(
    spark: SparkSession,
    input_paths: list[str],
    validator: RecordValidator,
    strategy: Strategy,
) -> DataFrame:
    is_product_file = F.col("file_name").contains(PRODUCT_FILE_MARKER)
    file_filters = {"products": is_product_file, "codes": ~is_product_file}
    relations = read_relations(spark, input_paths, file_filters, numbered=["codes"])
    products = validator.records(relations["products"], PRODUCT)
    return with_category_names(
        products, validator.records(relations["codes"], CODE), "", strategy
    )


def _join_output_fields(how: JoinType, mark_optional: bool) -> tuple:
    product = F.expr("concat('id : ', id, ', price : ', price, ', code : ', code)")
    name = F.col("name")
    if mark_optional and how in ("right", "full"):
        product = _format_optional(product)
    if mark_optional and how in ("left", "full"):
        name = _format_optional(name)
    return "code", (product, name)


def _format_optional(text: Column) -> Column:
    return F.coalesce(
        F.concat(F.lit("Optional["), text, F.lit("]")), F.lit("Optional.empty")
    )
