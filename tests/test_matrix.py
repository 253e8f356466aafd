import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from sparkworks.operators import matrix
from sparkworks.plans.sizing import small_table
from tests.support import assert_rows

MATRIX_SIZE = 25


def cells(spark, rows):
    return small_table(spark, rows, "i bigint, j bigint, v bigint")


def to_sparse_df(spark, dense):
    """Return the non-zero cells as a DataFrame, splitting each into two rows that sum to its value."""
    nonzero_cells = [(i, j, dense[i, j].item()) for i, j in np.argwhere(dense).tolist()]
    return cells(
        spark, [(i, j, addend) for i, j, v in nonzero_cells for addend in (v - 1, 1)]
    )


def to_dense_array(df):
    dense = np.zeros((MATRIX_SIZE, MATRIX_SIZE), dtype=np.int64)
    for i, j, v in df.collect():
        dense[i, j] = v
    return dense


@pytest.fixture(scope="module")
def dense():
    """Return a NumPy array of three sparse matrices, each with a dense first row and column."""
    rng = np.random.default_rng(0)
    mask = rng.random((3, MATRIX_SIZE, MATRIX_SIZE)) < 0.08
    mask[:, 0, :] = mask[:, :, 0] = True
    return rng.integers(-9, 10, (3, MATRIX_SIZE, MATRIX_SIZE)) * mask


def test_sums_and_products_match_numpy(spark, dense, any_size):
    a, b, c = dense
    dfs = [to_sparse_df(spark, values) for values in dense]
    assert (to_dense_array(matrix.matrix_add(*dfs)) == a + b + c).all()
    assert (to_dense_array(matrix.matrix_multiply(dfs[0], dfs[0])) == a @ a).all()
    assert (to_dense_array(matrix.matrix_multiply(*dfs)) == a @ b + c).all()
    assert (to_dense_array(matrix.matrix_gram(dfs[0])) == np.triu(a.T @ a)).all()


def test_power_iteration_matches_numpy(spark, dense, as_if_huge):
    scores = np.ones(MATRIX_SIZE)
    for _ in range(4):
        scores = np.abs(dense[0]) @ scores
        scores /= scores.max()
    assert_rows(
        matrix.power_iteration(to_sparse_df(spark, dense[0]), 4),
        enumerate(scores.tolist()),
    )


def test_power_iteration_can_converge_to_zero_vector(spark):
    assert_rows(
        matrix.power_iteration(cells(spark, [(0, 1, 5)]), 3), [(0, 0.0), (1, 0.0)]
    )


def test_zero_sums_are_kept_and_unmatched_cells_yield_no_products(spark):
    assert_rows(matrix.matrix_add(cells(spark, [(0, 1, 2), (0, 1, -2)])), [(0, 1, 0)])
    assert_rows(
        matrix.matrix_multiply(cells(spark, [(0, 0, 2)]), cells(spark, [(1, 1, 3)])), []
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_raises_regardless_of_ansi_mode(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    large_df = cells(spark, [(0, 0, 2**62)])
    for overflow_df in (
        matrix.matrix_add(large_df, large_df),
        matrix.matrix_multiply(large_df, large_df),
    ):
        with pytest.raises(SparkRuntimeException, match="overflow"):
            overflow_df.collect()
