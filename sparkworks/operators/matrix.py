"""Sparse integer matrices as DataFrames of ``(i, j, v)`` cells (coordinate format).

Missing cells are 0, duplicate cells are summed, and no shape is required. Cells that evaluate to
zero are retained. Arithmetic uses exact 64-bit integers, and an overflow fails the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.functions.arithmetic import checked_product, checked_sum
from sparkworks.operators.propagation import EdgeIndex
from sparkworks.operators.ranking import top_k
from sparkworks.operators.relational import tagged_union, union_all
from sparkworks.plans.iteration import Loop
from sparkworks.plans.skew import balanced_join
from sparkworks.plans.staging import keep_with_totals, stage

CELL = ("i", "j", "v")


def matrix_add(*matrices: DataFrame) -> DataFrame:
    """Return the element-wise sum. For a single matrix, this merges its duplicate cells."""
    cells = union_all(*(matrix.select(*CELL) for matrix in matrices))
    return cells.groupBy("i", "j").agg(checked_sum("v").alias("v"))


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap the rows and columns of a matrix."""
    return matrix.selectExpr("j AS i", "i AS j", "v")


def matrix_partial_products(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return ``(i, j, k, v)`` with ``v = a[i,k] * b[k,j]`` wherever both cells are present."""
    tagged = tagged_union({"a": a.select(*CELL), "b": b.select(*CELL)})
    cells = stage(tagged.groupBy("tag", "i", "j").agg(checked_sum("v").alias("v")))
    return _terms(cells.where("tag = 'a'"), cells.where("tag = 'b'"))


def matrix_multiply(
    a: DataFrame, b: DataFrame, addend: DataFrame | None = None
) -> DataFrame:
    """Return ``a @ b``, plus ``addend`` if given.

    Partial products are aggregated map-side and never materialized.
    """
    products = matrix_partial_products(a, b)
    return matrix_add(products) if addend is None else matrix_add(products, addend)


def product_hot_spots(a: DataFrame, b: DataFrame, top_n: int = 20) -> DataFrame:
    """Return ``(rank, k, a_cells, b_cells, terms, share)`` for the hottest join keys of ``a @ b``.

    Joining column ``k`` of ``a`` with row ``k`` of ``b`` yields ``terms`` partial products, and
    ``share`` is their fraction of the total. The products are only counted, so this is cheap even
    when the multiplication would be very large.
    """
    sides = {
        "a": a.selectExpr("j AS k", "i AS other"),
        "b": b.selectExpr("i AS k", "j AS other"),
    }
    key_counts = (
        tagged_union(sides)
        .distinct()
        .groupBy("k")
        .agg(
            F.expr("count_if(tag = 'a') AS a_cells"),
            F.expr("count_if(tag = 'b') AS b_cells"),
        )
        .selectExpr("*", "a_cells * b_cells AS terms")
        .where("terms > 0")
    )
    key_counts, totals = keep_with_totals(
        key_counts, terms=F.expr("sum(double(terms))")
    )
    hot_keys = top_k(key_counts, [F.desc("terms"), "k"], top_n)
    return hot_keys.withColumn("share", F.col("terms") / (totals["terms"] or 1))


def matrix_gram(matrix: DataFrame) -> DataFrame:
    """Return the upper triangle of the Gram matrix ``matrix.T @ matrix`` (column dot products)."""
    cells = stage(matrix_add(matrix))
    return matrix_add(_terms(transpose(cells), cells).where("i <= j"))


def power_iteration(matrix: DataFrame, iterations: int = 10) -> DataFrame:
    """Run power iteration on ``abs(matrix)`` and return ``(i, score)`` for every index.

    Scores start at 1 and are normalized to a maximum of 1 after each matrix-vector product.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    weights = matrix_add(matrix).selectExpr(
        "j AS src", "i AS dst", "abs(double(v)) AS weight"
    )
    weights, totals = keep_with_totals(weights, stage, cells=F.count("*"))

    with Loop(matrix.sparkSession, totals["cells"]) as loop:
        index = EdgeIndex(loop, weights, totals["cells"])
        messages = loop.bring_in(weights).withColumn("score", F.lit(1.0))
        for _ in range(iterations):
            sums = messages.groupBy("dst").agg(F.expr("sum(weight * score) AS score"))
            sums, stats = keep_with_totals(sums, loop.keep, largest=F.max("score"))
            scores = sums.withColumn(
                "score", F.col("score") / (stats["largest"] or 1.0)
            )
            messages = index.send(scores.withColumnRenamed("dst", "src"))
        scores = loop.hand_back(scores)

    zeros = weights.select(
        F.explode(F.array("src", "dst")).alias("i"), F.lit(0.0).alias("score")
    )
    return zeros.union(scores).groupBy("i").agg(F.max("score").alias("score"))


def _terms(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the partial products of two materialized matrices that have no duplicate cells."""
    pairs = balanced_join(
        a.selectExpr("i", "j AS k", "v AS a"),
        b.selectExpr("i AS k", "j", "v AS b"),
        "k",
    )
    return pairs.select("i", "j", "k", checked_product("a", "b").alias("v"))
