"""Queries on ``matrix_lines``, where ``file_name`` identifies the matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.jobs.matrices import (
    LEFT_FILE,
    RIGHT_FILE,
    add_matrices,
    multiply_matrices,
)
from sparkworks.operators import matrix
from sparkworks.plans.staging import scratch_path
from sparkworks.queries import sql
from sparkworks.queries.tables import load_feed, load_records, table_path
from sparkworks.streaming.jobs import stream_matrix_increments

TABLE = "matrix_lines"
ADDEND_FILE = "matrix_c"

_MATRICES = f"""cells AS MATERIALIZED (
    SELECT file_name, i, j, sum(listed)::BIGINT AS v
    FROM (SELECT file_name, {sql.integer("t[1]")} AS i, {sql.integer("t[2]")} AS j,
                 {sql.integer("t[3]")} AS listed
          FROM (SELECT file_name, {sql.words("line")} AS t FROM matrix_lines))
    WHERE i IS NOT NULL AND j IS NOT NULL AND listed IS NOT NULL GROUP BY ALL
),
a AS (SELECT i, j, v FROM cells WHERE file_name = 'matrix_a'),
b AS (SELECT i, j, v FROM cells WHERE file_name = 'matrix_b'),
c AS (SELECT i, j, v FROM cells WHERE file_name = 'matrix_c'),
terms AS (SELECT a.i, b.j, a.j AS k, a.v * b.v AS v FROM a JOIN b ON a.j = b.i)"""


def _cell_sums_sql(source: str) -> str:
    return (
        f"WITH {_MATRICES} SELECT i, j, sum(v)::BIGINT AS v FROM {source} GROUP BY i, j"
    )


def matrix_add_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all matrices element-wise and write the sum."""
    return add_matrices(spark, table_path(data_dir, TABLE), scratch_path(spark, "sum"))


def stream_matrix_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise matrix sum from a stream of cell increments."""
    feed = load_feed(spark, data_dir, TABLE)
    return stream_matrix_increments(spark, feed, scratch_path(spark, "sum")).wait()


MATRIX_SUM_SQL = _cell_sums_sql("cells")


def matrix_multiply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply ``matrix_a`` by ``matrix_b`` and write the product."""
    return multiply_matrices(
        spark, table_path(data_dir, TABLE), scratch_path(spark, "product")
    )


MATRIX_PRODUCT_SQL = _cell_sums_sql("terms")


def matrix_partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial products, for tracing how each result cell is computed."""
    return matrix.matrix_partial_products(
        *_load_matrices(spark, data_dir, LEFT_FILE, RIGHT_FILE)
    )


PARTIAL_PRODUCTS_SQL = f"WITH {_MATRICES} SELECT * FROM terms"


def matrix_multiply_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply two matrices and add a third in the same aggregation."""
    return matrix.matrix_multiply(
        *_load_matrices(spark, data_dir, LEFT_FILE, RIGHT_FILE, ADDEND_FILE)
    )


MULTIPLY_ADD_SQL = _cell_sums_sql("(FROM terms UNION ALL BY NAME FROM c)")


def matrix_product_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 join keys with the most partial products, to detect skew before multiplying."""
    return matrix.product_hot_spots(
        *_load_matrices(spark, data_dir, LEFT_FILE, RIGHT_FILE)
    )


PRODUCT_HOT_SPOTS_SQL = f"""
WITH {_MATRICES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, k))::INTEGER AS rank, k,
       count(DISTINCT i) AS a_cells, count(DISTINCT j) AS b_cells, count(*) AS terms,
       count(*) / sum(count(*)) OVER () AS share
FROM terms GROUP BY k QUALIFY rank <= 20
"""


def matrix_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix (pairwise column dot products) of ``matrix_a``."""
    return matrix.matrix_gram(*_load_matrices(spark, data_dir, LEFT_FILE))


GRAM_SQL = _cell_sums_sql(
    "(SELECT x.j AS i, y.j AS j, x.v * y.v AS v FROM a x JOIN a y ON x.i = y.i AND x.j <= y.j)"
)


def matrix_power_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the indexes of ``matrix_a`` with ten steps of power iteration."""
    return matrix.power_iteration(*_load_matrices(spark, data_dir, LEFT_FILE))


def _power_step_sql(step: int) -> str:
    return f"""scores_{step + 1} AS MATERIALIZED (
    SELECT i, coalesce(total / nullif(max(total) OVER (), 0), 0) AS score
    FROM scores_0 LEFT JOIN (
        SELECT a.i, sum(abs(v) * score) AS total FROM a JOIN scores_{step} s ON a.j = s.i GROUP BY 1
    ) USING (i)
)"""


POWER_ITERATION_SQL = f"""
WITH {_MATRICES},
scores_0 AS MATERIALIZED (
    SELECT i, 1::DOUBLE AS score FROM (SELECT i FROM a UNION SELECT j FROM a)
),
{", ".join(map(_power_step_sql, range(10)))}
SELECT * FROM scores_10
"""


def _load_matrices(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    cells_df = load_records(spark, data_dir, TABLE)
    return [cells_df.where(F.col("file_name") == name) for name in names]
