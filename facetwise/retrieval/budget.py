"""Truncate query results to fit a prompt's token budget."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.functions.arrays import array_or_empty
from facetwise.functions.numbers import null_to_zero
from facetwise.functions.text import estimate_tokens

TRIM_STEP_ROWS = 50


def trim_to_budget(
    results: DataFrame, rows_col: str, budget: int, step: int = TRIM_STEP_ROWS
) -> DataFrame:
    """Drop text rows from the end of the ``rows_col`` array, ``step`` rows at a time, until it fits ``budget``.

    Adds ``total_rows`` and ``total_tokens`` (before trimming) and ``kept_rows`` and ``kept_tokens`` (after).
    A single pass finds the longest prefix that fits, which determines the number of trim steps.
    """

    def accumulate_tokens(acc: Column, row_tokens: Column) -> Column:
        running_total = acc["spent"] + row_tokens
        return F.struct(
            running_total.alias("spent"),
            (acc["fitting"] + (running_total <= budget).cast("int")).alias("fitting"),
        )

    def estimate_row_tokens(row: Column) -> Column:
        return null_to_zero(
            _array_sum(
                F.transform(
                    row, lambda cell: F.greatest(estimate_tokens(cell), F.lit(1))
                )
            )
        )

    initial_state = F.struct(
        F.lit(0).cast("bigint").alias("spent"), F.lit(0).alias("fitting")
    )
    trim_steps = F.ceil((F.col("total_rows") - F.col("_scan.fitting")) / step)
    return (
        results.withColumn(
            "_costs", F.transform(array_or_empty(rows_col), estimate_row_tokens)
        )
        .withColumns(
            {
                "_scan": F.aggregate("_costs", initial_state, accumulate_tokens),
                "total_rows": F.size("_costs"),
            }
        )
        .withColumn("total_tokens", F.col("_scan.spent"))
        .withColumn(
            "kept_rows",
            F.greatest(F.col("total_rows") - step * trim_steps, F.lit(0)).cast("int"),
        )
        .withColumn("kept_tokens", _array_sum(F.slice("_costs", 1, F.col("kept_rows"))))
        .withColumn(rows_col, F.slice(array_or_empty(rows_col), 1, F.col("kept_rows")))
        .drop("_costs", "_scan")
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
