"""Queries on ``product_lines`` and ``code_lines``."""

from pyspark.sql import DataFrame, SparkSession

from sparkworks.analytics import products
from sparkworks.jobs import products as jobs
from sparkworks.jobs.incremental import CodeTable
from sparkworks.operators.relational import tagged_union
from sparkworks.plans.staging import scratch_path
from sparkworks.queries import sql
from sparkworks.queries.tables import load_feed, load_lines, load_records, table_path
from sparkworks.sources.batches import split_by_range
from sparkworks.sources.sinks import NULL_TEXT
from sparkworks.streaming.jobs import stream_named_products

PRODUCTS, CODES = "product_lines", "code_lines"


def _relations_sql(product_source: str, code_source: str) -> str:
    return f"""products AS (
    SELECT file_name, line_no, f[1] AS id, f[2] AS price, f[3] AS code
    FROM (SELECT *, {sql.packed("line")} AS f FROM {product_source}) WHERE len(f) >= 3
),
priced AS (
    SELECT code, id, amount AS price
    FROM (SELECT *, {sql.integer("price")} AS amount FROM products) WHERE amount IS NOT NULL
),
codes AS (
    SELECT file_name, line_no, f[1] AS code, f[2] AS name
    FROM (SELECT *, {sql.packed("line")} AS f FROM {code_source}) WHERE len(f) >= 2
),
latest AS (
    SELECT * FROM codes
    QUALIFY row_number() OVER (
        PARTITION BY code ORDER BY file_name DESC, line_no DESC, name DESC) = 1
)"""


_BOTH_TABLES = "(FROM product_lines UNION ALL BY NAME FROM code_lines)"
_BY_TABLE = _relations_sql(PRODUCTS, CODES)
_BY_FILE_NAME = _relations_sql(
    f"{_BOTH_TABLES} WHERE contains(file_name, 'relation_a')",
    f"{_BOTH_TABLES} WHERE NOT contains(file_name, 'relation_a')",
)


def product_lookup_side_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich products with category names from a separate lookup file and write the result."""
    return jobs.name_products(
        spark, *_input_paths(data_dir), scratch_path(spark, "named")
    )


def product_lookup_without_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich products using a skew-aware shuffle join, for lookup tables too large to broadcast."""
    df = products.with_category_names(
        *_load_relations(spark, data_dir), NULL_TEXT, strategy="shuffle"
    )
    return df.select("id", "price", "name")


SIDE_FILE_LOOKUP_SQL = f"""
WITH {_BY_TABLE}
SELECT id, price, coalesce(name, 'null') AS name FROM products LEFT JOIN latest USING (code)
"""


def product_lookup_shared_folder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich products with category names from the same input directory and write the result."""
    return jobs.name_products_in_folder(
        spark, _input_paths(data_dir), scratch_path(spark, "named")
    )


SHARED_FOLDER_LOOKUP_SQL = f"""
WITH {_BY_FILE_NAME}
SELECT id, price, coalesce(name, '') AS name FROM products LEFT JOIN latest USING (code)
"""


def product_lookup_code_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich products in the shared directory with category names and write them sorted by code."""
    return jobs.name_products_in_code_order(
        spark, _input_paths(data_dir), scratch_path(spark, "named")
    )


CODE_ORDER_LOOKUP_SQL = f"""
WITH {_BY_FILE_NAME}
SELECT code, id, price, coalesce(name, '') AS name FROM products LEFT JOIN latest USING (code)
"""


def stream_product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a stream of products with category names from the static lookup table."""
    feed = load_feed(spark, data_dir, PRODUCTS)
    code_path = table_path(data_dir, CODES)
    return stream_named_products(
        spark, feed, code_path, scratch_path(spark, "named")
    ).wait()


NAMED_PRODUCT_LINES_SQL = f"""
WITH {_BY_TABLE}
SELECT products.file_name, products.line_no, id, price, coalesce(name, 'null') AS name
FROM products LEFT JOIN latest USING (code)
"""


def product_code_four_joins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inner, left, right and full joins of products and codes, and return their union."""
    joins = jobs.write_all_joins(
        spark, *_input_paths(data_dir), scratch_path(spark, "products")
    )
    return tagged_union(joins, "join_type").select(
        "join_type", "code", "id", "price", "name"
    )


FOUR_JOINS_SQL = f"""
WITH products AS (
    SELECT f[3] AS code, {sql.integer("f[1]")} AS id, {sql.integer("f[2]")} AS price
    FROM (SELECT {sql.split_positional("line", "|")} AS f FROM product_lines)
    WHERE len(f) >= 3 AND id IS NOT NULL AND price IS NOT NULL
),
codes AS (
    SELECT f[1] AS code, f[2] AS name
    FROM (SELECT {sql.split_positional("line", "|")} AS f FROM code_lines) WHERE len(f) >= 2
)
SELECT 'inner' AS join_type, code, id, price, name FROM products JOIN codes USING (code)
UNION ALL SELECT 'left', code, id, price, name FROM products LEFT JOIN codes USING (code)
UNION ALL SELECT 'right', code, id, price, name FROM products RIGHT JOIN codes USING (code)
UNION ALL SELECT 'full', code, id, price, name FROM products FULL JOIN codes USING (code)
"""


def tagged_relations_secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union products and codes with a source tag, ordering lookup rows first within each code."""
    return products.union_tagged_by_code(*_load_relations(spark, data_dir))


TAGGED_BY_CODE_SQL = f"""
WITH {_BY_TABLE},
tagged AS (
    SELECT code, file_name, line_no, 'A' AS tag, id || '|' || price AS payload FROM products
    UNION ALL SELECT code, file_name, line_no, 'B', name FROM codes
)
SELECT code,
       row_number() OVER (PARTITION BY code ORDER BY tag DESC, file_name, line_no) AS position,
       tag, payload
FROM tagged
"""


def code_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the code files in batches into a table holding the latest name per code."""
    batches = split_by_range(load_lines(spark, data_dir, CODES), "file_name", 2)
    return CodeTable(spark, scratch_path(spark, "codes")).apply(*batches)


CURRENT_CODES_SQL = (
    f"WITH {_BY_TABLE} SELECT code, name, file_name, line_no FROM latest"
)


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices per category name."""
    return products.summarize_prices(*_load_relations(spark, data_dir))


PRICE_SUMMARY_SQL = f"""
WITH {_BY_TABLE}
SELECT coalesce(name, '') AS name, count(*) AS products, sum(price)::BIGINT AS total_price,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM priced LEFT JOIN latest USING (code) GROUP BY 1
"""


def priciest_products_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most expensive products per code, with the category name."""
    return products.get_top_priced_per_code(*_load_relations(spark, data_dir))


PRICIEST_PER_CODE_SQL = f"""
WITH {_BY_TABLE}
SELECT code, (row_number() OVER (PARTITION BY code ORDER BY price DESC, id))::INTEGER AS rank,
       id, price, coalesce(name, '') AS name
FROM (SELECT DISTINCT * FROM priced) LEFT JOIN latest USING (code) QUALIFY rank <= 3
"""


def unmatched_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that are missing from the lookup table, unused or mapped to conflicting names."""
    return products.audit_codes(*_load_relations(spark, data_dir))


CODE_AUDIT_SQL = f"""
WITH {_BY_TABLE},
used AS (SELECT code, count(*) AS uses FROM products GROUP BY code),
named AS (SELECT code, count(DISTINCT name) AS spellings FROM codes GROUP BY code)
SELECT code,
       CASE WHEN spellings IS NULL THEN 'unknown' WHEN uses IS NULL THEN 'unused'
            WHEN spellings > 1 THEN 'conflicting' END AS problem,
       coalesce(uses, 0) AS products, coalesce(spellings, 0) AS names
FROM used FULL JOIN named USING (code) WHERE problem IS NOT NULL
"""


def _input_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, PRODUCTS), table_path(data_dir, CODES)]


def _load_relations(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_records(spark, data_dir, PRODUCTS), load_records(spark, data_dir, CODES)
