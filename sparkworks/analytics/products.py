"""Reports on products ``(id, price, code)`` and their category lookup table ``(code, name)``.

Codes are joined by exact string match. For duplicate codes, the name on the last line is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.functions.values import to_integer
from sparkworks.operators.joins import Strategy, lookup_join
from sparkworks.operators.ranking import top_k_per_group
from sparkworks.operators.relational import tagged_union, union_all, with_position
from sparkworks.plans.evaluation import evaluate_once
from sparkworks.plans.staging import checkpoint
from sparkworks.sources.lines import LINE_KEY

PRODUCT_TAG, CODE_TAG = "A", "B"


def with_category_names(
    df: DataFrame,
    codes: DataFrame,
    default_name: str = "",
    strategy: Strategy = "broadcast",
) -> DataFrame:
    """Add the ``name`` for each row's ``code``, using ``default_name`` for unmatched codes."""
    lookup = codes.select("code", "name", *LINE_KEY)
    return lookup_join(df, lookup, "code", LINE_KEY, default_name, strategy)


def union_tagged_by_code(products: DataFrame, codes: DataFrame) -> DataFrame:
    """Union products and codes into ``(code, position, tag, payload)``.

    Within each code, lookup rows are numbered before product rows, both in input order.
    """
    combined = tagged_union(
        {
            PRODUCT_TAG: products.withColumn(
                "payload", F.concat_ws("|", "id", "price")
            ),
            CODE_TAG: codes.withColumnRenamed("name", "payload"),
        }
    )
    is_product = (F.col("tag") == PRODUCT_TAG).alias("is_product")
    combined = combined.select("code", "tag", "payload", is_product, *LINE_KEY)
    numbered = with_position(combined, ["code"], ["is_product", *LINE_KEY])
    return numbered.select("code", "position", "tag", "payload")


def summarize_prices(products: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the product count and total, min, max and mean price per category name.

    Prices are pre-aggregated so the lookup join processes only one row per code.
    """
    min_max_aggs = [
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]
    sum_aggs = [
        F.sum("products").alias("products"),
        F.sum("total_price").alias("total_price"),
    ]
    per_product = _filter_valid_prices(products).selectExpr(
        "code",
        "1L AS products",
        "price AS total_price",
        "price AS min_price",
        "price AS max_price",
    )
    per_code = checkpoint(per_product.groupBy("code").agg(*sum_aggs, *min_max_aggs))
    per_name = (
        with_category_names(per_code, codes)
        .groupBy("name")
        .agg(*sum_aggs, *min_max_aggs)
    )
    return per_name.selectExpr("*", "total_price / products AS avg_price")


def get_top_priced_per_code(
    products: DataFrame, codes: DataFrame, k: int = 3
) -> DataFrame:
    """Return ``(code, rank, id, price, name)`` for each code's top distinct products by price."""
    distinct_products = _filter_valid_prices(products).distinct()
    ranked = checkpoint(
        top_k_per_group(distinct_products, ["code"], [F.desc("price"), "id"], k)
    )
    return with_category_names(ranked, codes).select(
        "code", "rank", "id", "price", "name"
    )


def audit_codes(products: DataFrame, codes: DataFrame) -> DataFrame:
    """Return ``(code, problem, products, names)`` for unknown, unused or conflicting codes."""
    combined = union_all(products.select("code"), codes.select("code", "name"))
    code_stats = (
        combined.groupBy("code", "name")
        .count()
        .groupBy("code")
        .agg(
            F.expr("sum(if(name IS NULL, count, 0)) AS products"),
            F.count("name").alias("names"),
        )
    )
    problem = (
        F.when(F.col("names") == 0, "unknown")
        .when(F.col("products") == 0, "unused")
        .when(F.col("names") > 1, "conflicting")
    )
    return code_stats.select(
        "code", problem.alias("problem"), "products", "names"
    ).dropna(subset="problem")


def _filter_valid_prices(products: DataFrame) -> DataFrame:
    """Return ``(code, id, price)`` for products whose price parses as an integer."""
    parsed = evaluate_once(products, {"amount": to_integer("price")})
    return parsed.where("amount IS NOT NULL").selectExpr(
        "code", "id", "amount AS price"
    )
