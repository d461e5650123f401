"""Interval overlap join, implemented as a binned equi-join that evaluates each pair at most once.

Two intervals overlap only if the later one starts inside the other. Each interval is therefore indexed
by the few bins it covers, and each start point probes the bins that contain it.

Bin boundaries come from the quantiles of all bounds, so bins contain roughly equal numbers of bounds
regardless of skew or outliers. Bins come in several sizes, and each interval uses the size that fits its
length. Long or unbounded intervals thus generate no more rows than short ones, and the number of candidate
pairs stays proportional to the number of actual overlaps.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.functions import quote
from facetwise.functions.dates import EPOCH, moment
from facetwise.operators.joins import salted_join, union_by_name

QUANTILES = 256
# Consecutive bin sizes differ by a factor of 2 ** _BIN_SIZE_STEP.
_BIN_SIZE_STEP = 4
# Bounds of greater magnitude, including infinities, are clamped into the outermost bins.
_MAX_ABS_BOUND = 1e150


class Span(NamedTuple):
    """The lower and upper bound columns of an interval. Use the same column for both to represent a point.

    A null bound matches nothing, unless its column is in ``open``, in which case that side is unbounded.
    """

    low: str
    high: str
    open: frozenset[str] = frozenset()

    @property
    def is_point(self) -> bool:
        return self.low == self.high and self.low not in self.open

    def prefixed(self, prefix: str) -> "Span":
        return Span(
            prefix + self.low,
            prefix + self.high,
            frozenset(prefix + name for name in self.open),
        )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_span: Span,
    right_span: Span,
    condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Join on ``condition``, which must imply that neither side's lower bound exceeds the other's upper bound.

    Bounds must be numbers, dates or timestamps. A ``left`` join is supported only if the left rows are points.
    """
    if how != "inner" and not (how == "left" and left_span.is_point):
        raise ValueError(
            "Intervals can only be joined with an inner join, or points with a left one"
        )
    tz_aware = "timestamp" in (
        *_get_bound_types(left, left_span),
        *_get_bound_types(right, right_span),
    )
    left = _with_numeric_bounds(left, left_span, tz_aware)
    right = _with_numeric_bounds(right, right_span, tz_aware)
    bound = F.explode(F.array("_low", "_high")).alias("bound")
    bounds = union_by_name(
        left.select(bound, F.lit(True).alias("is_left")), right.select(bound)
    )
    probabilities = ", ".join(f"{i / QUANTILES}D" for i in range(QUANTILES + 1))
    agg_exprs = (
        f"percentile_approx(bound, array({probabilities}))",
        "count(is_left)",
        "count_if(is_left IS NULL)",
    )
    cuts, *counts = bounds.selectExpr(*agg_exprs).first()
    # One base bin per bound on the smaller side gives about one false-positive candidate per row.
    axis = _BinAxis(
        sorted({*(cuts or ()), -_MAX_ABS_BOUND, _MAX_ABS_BOUND}),
        math.ceil(min(counts) / QUANTILES) + 1,
    )
    left = axis.place(left, left_span)
    right = axis.place(right, right_span)

    # Tie-break: if both rows start in the same base bin, the left row is the probe side.
    left_bins = [_start_bins(_sizes(right, right_span), by_left=True)]
    right_bins = [_covered_bins(by_left=True)]
    if not left_span.is_point:
        left_bins.append(_covered_bins(by_left=False))
        right_bins.append(_start_bins(_sizes(left, left_span), by_left=False))
    dedup_condition = F.col("_by_left") == (
        F.col("_left_first") >= F.col("_right_first")
    )
    sides = (
        _explode_bins(left, left_bins, "_left_first"),
        _explode_bins(right, right_bins, "_right_first"),
    )
    join_keys = ["_by_left", "_bin_size", "_bin"]
    return salted_join(
        *sides, join_keys, how, condition=dedup_condition & condition
    ).drop(*join_keys, "_left_first", "_right_first")


class _BinAxis(NamedTuple):
    """Maps values to base (smallest) bins, splitting each range between ``cuts`` into ``steps`` equal-width bins."""

    cuts: Sequence[float]
    steps: int

    def place(self, df: DataFrame, span: Span) -> DataFrame:
        """Add each row's ``_first`` and ``_last`` base bin index, and ``_size``, the log2 of its bin size."""
        first_bin = self._bin("_low")
        last_bin = F.col("_first") if span.is_point else self._bin("_high")
        # A reversed interval can still match an enclosing interval, which then contains its start.
        length = F.greatest(F.col("_last") - F.col("_first"), F.lit(0))
        size = (
            F.ceil(F.log2(F.greatest(length / 2, F.lit(1))) / _BIN_SIZE_STEP).cast(
                "int"
            )
            * _BIN_SIZE_STEP
        )
        start_bin = F.when(F.col("_last").isNotNull(), F.col("_first"))
        binned_df = (
            df.withColumn("_first", first_bin)
            .withColumn("_last", last_bin)
            .drop("_low", "_high")
        )
        return binned_df.withColumns(
            {"_first": start_bin, "_last": start_bin + length, "_size": size}
        )

    def _bin(self, bound_col: str) -> Column:
        cuts = F.expr(f"array({', '.join(f'{cut!r}D' for cut in self.cuts)})")
        strides = F.array(
            *(
                F.lit(1 << power)
                for power in reversed(range(len(self.cuts).bit_length()))
            )
        )

        def binary_search_step(acc: Column, stride: Column) -> Column:
            candidate = acc["stretch"] + stride
            return F.when(
                F.get(cuts, candidate) < acc["value"],
                acc.withField("stretch", candidate),
            ).otherwise(acc)

        def to_bin_index(acc: Column) -> Column:
            bucket = F.width_bucket(
                acc["value"], cuts[acc["stretch"]], cuts[acc["stretch"] + 1], self.steps
            )
            return acc["stretch"].cast("bigint") * (self.steps + 1) + bucket

        return F.aggregate(
            strides,
            F.struct(F.col(bound_col).alias("value"), F.lit(0).alias("stretch")),
            binary_search_step,
            to_bin_index,
        )


def _get_bound_types(df: DataFrame, span: Span) -> list[str]:
    return [
        data_type
        for _, data_type in df.select(quote(span.low), quote(span.high)).dtypes
    ]


def _with_numeric_bounds(df: DataFrame, span: Span, tz_aware: bool) -> DataFrame:
    """Add the bounds as order-preserving finite doubles, ``_low`` and ``_high``. Times become epoch seconds."""
    bounds = []
    for name, data_type, unbounded_value in zip(
        (span.low, span.high),
        _get_bound_types(df, span),
        (-_MAX_ABS_BOUND, _MAX_ABS_BOUND),
    ):
        numeric = column = F.col(quote(name))
        if data_type == "string":
            raise ValueError(f"A range needs numbers or times, but {name} is text")
        if data_type.startswith(("date", "timestamp")):
            since_epoch = (
                column.cast("timestamp_ltz")
                if tz_aware
                else column.cast("timestamp_ntz") - moment(EPOCH)
            )
            numeric = since_epoch.cast("decimal(20,6)")
        clamped = F.greatest(
            F.least(numeric.cast("double"), F.lit(_MAX_ABS_BOUND)),
            F.lit(-_MAX_ABS_BOUND),
        )
        bounds.append(
            F.when(column.isNotNull(), clamped).otherwise(
                unbounded_value if name in span.open else None
            )
        )
    return df.withColumns(dict(zip(("_low", "_high"), bounds)))


def _sizes(binned_df: DataFrame, span: Span) -> list[int]:
    """Return the distinct bin sizes in use. There are at most sixteen."""
    return (
        [0]
        if span.is_point
        else sorted(size for (size,) in binned_df.select("_size").distinct().collect())
        or [0]
    )


def _bin_key(by_left: bool, size: Column, bin_index: Column) -> Column:
    return F.struct(
        F.lit(by_left).alias("_by_left"),
        size.alias("_bin_size"),
        bin_index.alias("_bin"),
    )


def _start_bins(sizes: Sequence[int], by_left: bool) -> Column:
    return F.array(
        *(
            _bin_key(by_left, F.lit(size), F.shiftright("_first", size))
            for size in sizes
        )
    )


def _covered_bins(by_left: bool) -> Column:
    bin_indices = F.expr(
        "sequence(shiftright(_first, _size), shiftright(_last, _size))"
    )
    return F.transform(
        bin_indices, lambda bin_index: _bin_key(by_left, F.col("_size"), bin_index)
    )


def _explode_bins(
    binned_df: DataFrame, bins: Sequence[Column], first_bin_col: str
) -> DataFrame:
    exploded = binned_df.select("*", F.inline_outer(F.concat(*bins)))
    return exploded.withColumnRenamed("_first", first_bin_col).drop("_last", "_size")
