"""Skew-resistant window functions over groups of any size.

A standard window sends each group to one task. Here, a group above the hot key threshold is
range-partitioned into *slices*, using bounds sampled from its sort order. Each slice is a separate
window partition, and the state it needs from preceding slices (a subtotal, the last value) is
joined from a table with one row per slice. Sampling only affects the bounds: results are exact.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparkworks.functions import ColumnOrName, as_column
from sparkworks.plans.evaluation import evaluate_once
from sparkworks.plans.sizing import hot_key_threshold
from sparkworks.plans.staging import keep_with_totals, stage

# A row's slice index within its group; null in groups that were not split.
_SLICE = "_slice"
_IN_CUT_GROUP = "_in_cut_group"
_CUTS = "_cuts"
_CARRIED = "_carried"
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Chained calculations share one shuffle."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        keep: Callable[[DataFrame], DataFrame] | None = stage,
        weight: str | None = None,
    ) -> Self:
        """Split oversized groups into slices. Without keys, the whole table is one group.

        ``order_by`` sorts ascending and should be unique within a group. ``df`` is read several
        times, so ``keep`` materializes it first; pass None if it is read directly from a table.
        ``weight`` names a row count column for pre-aggregated input.
        """
        keys, order_by = tuple(keys), tuple(order_by)
        row_weight = F.col(weight) if weight else F.lit(1)
        if keep:
            df, totals = keep_with_totals(df, keep, weight=F.sum(row_weight))
        else:
            totals = df.agg(F.sum(row_weight).alias("weight")).first()
        bounds_df, max_bounds = _sample_range_bounds(
            df, keys, order_by, row_weight, totals["weight"] or 0
        )
        if not max_bounds:
            return cls(df, keys, order_by, is_cut=False)
        sliced_df = _with_slice(
            _join_slice_values(df, bounds_df, keys), order_by, max_bounds
        )
        return cls(sliced_df, keys, order_by, is_cut=True)

    @property
    def rows(self) -> DataFrame:
        """The current result, without the internal slice columns."""
        return self.sliced.drop(_IN_CUT_GROUP, _SLICE)

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``; subsequent calculations see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_position(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        return self._with_sum(
            name, F.row_number().over(self._window).cast("bigint"), F.count("*")
        )

    def with_total_before(self, name: str, value: ColumnOrName) -> Self:
        """Add each group's exclusive running total of ``value``, a non-null integer column."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with_sum(
            name, F.sum(value).over(running_window) - as_column(value), F.sum(value)
        )

    def with_previous(self, name: str, value: ColumnOrName) -> Self:
        """Add the lag of ``value``, a non-null column. The first row of each group gets null."""
        return self._with_carry(
            name,
            within_slice=F.lag(value).over(self._window),
            summary=F.max_by(value, F.struct(*self.order)),
            carry=lambda last_value, window: F.lag(last_value).over(window),
            combine=F.coalesce,
        )

    @property
    def _partition_columns(self) -> tuple[str, ...]:
        return (*self.keys, _SLICE) if self.is_cut else self.keys

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition_columns).orderBy(*self.order)

    def _with_sum(self, name: str, within_slice: Column, subtotal: Column) -> Self:
        return self._with_carry(
            name,
            within_slice,
            summary=subtotal,
            carry=lambda total, window: F.sum(total).over(window) - total,
            combine=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
        )

    def _with_carry(
        self,
        name: str,
        within_slice: Column,
        summary: Column,
        carry: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Compute a column per slice, then combine it with the aggregates of preceding slices."""
        result_df = self.sliced.withColumn(name, within_slice)
        if self.is_cut:
            carry_df = (
                self.sliced.where(_IN_CUT_GROUP)
                .groupBy(*self._partition_columns)
                .agg(summary.alias(_CARRIED))
                .withColumn(
                    _CARRIED,
                    carry(
                        F.col(_CARRIED), Window.partitionBy(*self.keys).orderBy(_SLICE)
                    ),
                )
            )
            result_df = _join_slice_values(result_df, carry_df, self._partition_columns)
            result_df = result_df.withColumn(
                name, combine(F.col(name), F.col(_CARRIED))
            ).drop(_CARRIED)
        return replace(self, sliced=result_df)


def _sample_range_bounds(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    total_weight: int,
) -> tuple[DataFrame | None, int]:
    """Return the sorted range bounds of each oversized group and the maximum number per group.

    A fixed number of rows is sampled per slice, so the sample size scales with the shuffle
    partition count rather than the data volume.
    """
    threshold = hot_key_threshold(df.sparkSession, total_weight)
    if total_weight <= threshold:
        return None, 0
    step = min(_SAMPLES_PER_SLICE, threshold)
    bounds_expr = (
        f"transform(sequence({step}, size(_sample) - 1, {step}), at -> _sample[at])"
    )
    bounds_df = (
        df.where(F.rand(seed=0) < weight * (step / threshold))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("_sample"))
        .where(f"size(_sample) > {step}")
        .select(*keys, F.expr(bounds_expr).alias(_CUTS))
    )
    bounds_df, totals = keep_with_totals(bounds_df, most=F.max(F.size(_CUTS)))
    return bounds_df, totals["most"] or 0


def _with_slice(df: DataFrame, order_by: Sequence[str], max_bounds: int) -> DataFrame:
    """Add each row's slice index (the number of bounds at or before it) using binary search."""
    has_bounds = F.isnotnull(_CUTS)
    df = df.withColumns({_IN_CUT_GROUP: has_bounds, _SLICE: F.when(has_bounds, 0)})
    sort_key = f"struct({', '.join(f'`{name}`' for name in order_by)})"
    for power in reversed(range(max_bounds.bit_length())):
        candidate = f"{_SLICE} + {2**power}"
        step_expr = (
            f"if(get({_CUTS}, {candidate} - 1) <= {sort_key}, {candidate}, {_SLICE})"
        )
        df = df.withColumn(_SLICE, F.expr(step_expr))
    # Block predicate pushdown: a filter expression would triple in size at each search step.
    return evaluate_once(df, {_SLICE: F.col(_SLICE)}).drop(_CUTS)


def _join_slice_values(
    df: DataFrame, values_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the last column of ``values_df`` (at most one row per slice) with a null-safe join."""
    value_col = values_df.columns[-1]
    if not keys:
        return df.withColumn(value_col, values_df.scalar())
    aliases = [f"_key_{index}" for index in range(len(keys))]
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in zip(keys, aliases)
    ]
    lookup_df = F.broadcast(values_df.toDF(*aliases, value_col))
    return df.join(lookup_df, join_condition, "left").drop(*aliases)
