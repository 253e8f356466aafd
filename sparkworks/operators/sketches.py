"""Approximate aggregates using Spark's mergeable sketches, which do not grow with group size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.plans.sizing import shuffle_width

# 2**14 HyperLogLog registers give a standard error of 0.8%; small sets are counted almost exactly.
_DISTINCT_PRECISION = 14
# Items per KLL quantile sketch: exact up to this many rows, with rank error within 0.2% above it.
_QUANTILE_SKETCH_SIZE = 4096
# A frequent-items sketch that tracks n items has a count error below this factor * total / n.
_FREQUENT_ITEMS_ERROR = 3.5


def approx_distinct_with_total(
    df: DataFrame, key_col: str, value_col: str, precision: int = _DISTINCT_PRECISION
) -> DataFrame:
    """Estimate distinct counts per key, plus a grand total row.

    Returns ``(is_total, key_col, values, distinct_values)``, where ``values`` is an exact count.
    The total merges the per-key sketches, so the input is read only once.
    """
    per_key = df.groupBy(key_col).agg(
        F.count(value_col).alias("values"),
        F.hll_sketch_agg(value_col, precision).alias("sketch"),
    )
    total = per_key.agg(
        F.coalesce(F.sum("values"), F.lit(0)).alias("values"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    combined = per_key.withColumn("is_total", F.lit(False)).unionByName(
        total.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), "values")
    return combined.select(
        "is_total", key_col, "values", estimate.alias("distinct_values")
    )


def approx_frequent_values(
    df: DataFrame, column: str, min_share: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Return ``(column, estimate, total)`` for values occurring in at least ``min_share`` of rows.

    Each estimate is within ``max_error * total`` of the true count, regardless of row order. There
    are no false negatives, and no value with a share below ``min_share - 2 * max_error`` is
    reported.
    """
    if not 0 < max_error < min_share <= 1:
        raise ValueError("need 0 < max_error < min_share <= 1")
    max_tracked = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / max_error))
    cutoff = min_share - max_error
    max_candidates = F.lit(math.ceil(1 / max(cutoff - max_error, max_error)))

    # Merge sketches per bucket first, so no single task merges one from every input partition.
    bucket = F.pmod(F.spark_partition_id(), F.lit(shuffle_width(df.sparkSession)))
    bucket_sketches = (
        df.select(column, bucket.alias("_lane"))
        .groupBy("_lane")
        .agg(
            F.call_function("approx_top_k_accumulate", column, max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows, as there would be no sketch to read.
    merged = bucket_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = F.call_function("approx_top_k_estimate", "sketch", max_candidates)
    return merged.select(F.inline(top_items).alias(column, "estimate"), "total").where(
        F.col("estimate") >= F.col("total") * cutoff
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles of an integer column per group, as ``(*keys, count, *quantiles)``.

    Each quantile is an actual value from the column, with no interpolation.
    """
    sketches = df.groupBy(*keys).agg(
        F.count(value_col).alias("count"),
        F.kll_sketch_agg_bigint(value_col, _QUANTILE_SKETCH_SIZE).alias("_sketch"),
    )
    estimates = F.kll_sketch_get_quantile_bigint(
        "_sketch", F.lit(list(quantiles.values()))
    )
    quantile_cols = [
        F.get("_found", index).alias(name) for index, name in enumerate(quantiles)
    ]
    return sketches.withColumn("_found", estimates).select(
        *keys, "count", *quantile_cols
    )
