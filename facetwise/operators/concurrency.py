"""Count concurrent intervals with a sweep line, without materializing the overlapping pairs.

Each start emits +1 and each end emits -1, so a running sum over these events gives the concurrency level at
any time. A burst of n simultaneous intervals produces 2n rows, whereas an overlap join would produce n squared.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.functions import quote
from facetwise.functions.dates import add_periods, truncate
from facetwise.operators.calendar import expand_interval
from facetwise.operators.ordered import with_running_aggregates
from facetwise.sources.workspace import checkpoint


def levels(spans: DataFrame, by: Sequence[str], start: str, end: str) -> DataFrame:
    """Split each group's busy time into disjoint segments with ``since``, ``until`` and concurrency ``level``.

    Spans are half-open: ``[start, end)``. Spans that are empty, reversed or have a null bound are ignored.
    Skewed groups are split into ranges that are processed in parallel.
    """
    start_ts = F.col(quote(start))
    end_ts = F.col(quote(end))
    events = F.array(
        *(
            F.struct(ts.alias("until"), F.lit(delta).alias("_step"))
            for ts, delta in ((start_ts, 1), (end_ts, -1))
        )
    )
    grouped_events = (
        spans.filter(start_ts < end_ts)
        .select(*by, F.inline(events))
        .groupBy(*by, "until")
    )
    deltas = checkpoint(
        grouped_events.agg(F.sum("_step").alias("_step")).filter(F.col("_step") != 0)
    )
    segments = with_running_aggregates(
        deltas,
        by,
        ["until"],
        {"level": ("sum", "_step"), "since": ("max", "until")},
        exclusive=True,
    )
    return segments.filter(F.col("level") > 0).select(*by, "since", "until", "level")


def compute_concurrency_by_period(
    spans: DataFrame, by: Sequence[str], start: str, end: str, unit: str
) -> DataFrame:
    """Return one row per group and ``period_start`` with an active span, including spans that started earlier.

    ``peak`` is the maximum concurrency, first reached at ``peak_at``. ``busy_seconds`` is the time with at least
    one active span, and ``total_seconds`` is the summed duration of all spans in the period. Output ends with the
    period of the latest start, since concurrency is unknown after that; open-ended spans run until this cutoff.
    """
    start_ts, end_ts = (
        F.col(quote(bound)).cast("timestamp_ntz") for bound in (start, end)
    )
    (cutoff,) = spans.agg(
        add_periods(truncate(F.max(start_ts), unit), 1, unit).cast("string")
    ).first()
    capped_end = F.least(end_ts, F.lit(cutoff).cast("timestamp_ntz"))
    segments = levels(
        spans.select(*by, start_ts.alias("_start"), capped_end.alias("_end")),
        by,
        "_start",
        "_end",
    )

    since = F.greatest("since", "period_start")
    until = F.least("until", add_periods("period_start", 1, unit))
    seconds = (until - since).cast("decimal(20,6)")
    return (
        expand_interval(segments, "since", "until", unit, "period_start")
        .filter(since < until)
        .groupBy(*by, "period_start")
        .agg(
            F.max("level").alias("peak"),
            F.min_by(since, F.struct(-F.col("level"), since)).alias("peak_at"),
            F.sum(seconds).cast("double").alias("busy_seconds"),
            F.sum(seconds * F.col("level")).cast("double").alias("total_seconds"),
        )
    )
