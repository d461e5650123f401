"""Dense time series: gap filling, cumulative measures and period-over-period comparisons.

Windows here operate on one row per period, so partition size is bounded by the length of the calendar.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetwise.functions import ColumnOrName, as_column
from facetwise.functions.dates import moment, add_periods, truncate, unit_interval
from facetwise.operators.joins import union_by_name


@dataclass(frozen=True)
class Calendar:
    """An inclusive range of ``unit`` periods, from the one containing ``start`` to the one containing ``end``."""

    unit: str
    start: date | str
    end: date | str

    def holds(self, period: ColumnOrName) -> Column:
        """Return whether a period start falls within this calendar."""
        return as_column(period).between(
            truncate(moment(self.start), self.unit), moment(self.end)
        )

    def spine(self, spark: SparkSession, period_col: str) -> DataFrame:
        """Build a date spine with one row per period."""
        return expand_interval(
            spark.range(1), moment(self.start), moment(self.end), self.unit, period_col
        ).drop("id")


def expand_interval(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName, unit: str, period_col: str
) -> DataFrame:
    """Explode each row into one row per period, from the period containing ``start`` through ``end``.

    A row is dropped if either bound is null or ``end`` precedes the first period.
    """
    first_period = truncate(start, unit)
    end_ts = as_column(end).cast("timestamp_ntz")
    return df.withColumn(
        period_col,
        F.explode(
            F.when(
                first_period <= end_ts,
                F.sequence(first_period, end_ts, unit_interval(unit)),
            )
        ),
    )


def fill_calendar(
    totals: DataFrame, by: Sequence[str], period_col: str, calendar: Calendar
) -> DataFrame:
    """Gap-fill every series to one row per calendar period, with null measures for missing periods.

    ``totals`` has one row per series (``by``) and period start (``period_col``); its other columns are measures.
    Rows outside the calendar add their series to the output, but their values are ignored.
    """
    measures = [name for name in totals.columns if name not in (*by, period_col)]
    first_period = truncate(moment(calendar.start), calendar.unit)
    end_ts = moment(calendar.end)
    in_calendar = calendar.holds(period_col)
    if not by:
        # Without grouping keys there is a single series, which must exist even if the input is empty.
        totals = union_by_name(totals, calendar.spine(totals.sparkSession, period_col))
    observed = totals.groupBy(
        *by,
        F.when(in_calendar, F.col(period_col)).otherwise(first_period).alias("_known")
    ).agg(*[F.max(F.when(in_calendar, F.col(name))).alias(name) for name in measures])

    # Each row is expanded to fill the gap after it; the first row also fills the leading gap.
    window = Window.partitionBy(*by).orderBy("_known")
    spans = observed.withColumns(
        {
            "_from": F.when(F.row_number().over(window) == 1, first_period).otherwise(
                F.col("_known")
            ),
            "_through": F.coalesce(
                add_periods(F.lead("_known").over(window), -1, calendar.unit), end_ts
            ),
        }
    )
    is_observed = F.col(period_col) == F.col("_known")
    return expand_interval(
        spans, "_from", "_through", calendar.unit, period_col
    ).select(
        *by,
        period_col,
        *[F.when(is_observed, F.col(name)).alias(name) for name in measures]
    )


def to_date(measure: Column, by: Sequence[str], period_col: str) -> Column:
    """Return a cumulative aggregate over a gap-filled series, from its first period through the current one."""
    return measure.over(
        Window.partitionBy(*by)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_lagged_values(
    filled_df: DataFrame,
    by: Sequence[str],
    period_col: str,
    measure: str,
    offsets: Mapping[str, int],
) -> DataFrame:
    """Add a column to a gap-filled series for each entry in ``offsets``, lagging ``measure`` by that many periods."""
    window = Window.partitionBy(*by).orderBy(period_col)
    return filled_df.withColumns(
        {name: F.lag(measure, offset).over(window) for name, offset in offsets.items()}
    )
