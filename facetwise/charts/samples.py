"""Sample rows and column values from query results for chart selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.functions import quote
from facetwise.operators.joins import null_safe_join
from facetwise.operators.ranking import top_n_per_group

SAMPLE_ROWS = 15
SAMPLE_VALUES = 5


def draw_random_sample(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    n: int = SAMPLE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return a uniform sample of ``n`` rows per group, numbered in ``sample_no``.

    Rows are ranked by a seeded hash of their id, so the sample is deterministic regardless of file order,
    partitioning or task retries.
    """
    return top_n_per_group(
        df,
        group_cols,
        [F.xxhash64(F.lit(seed), *group_cols, id_col), id_col],
        n,
        "sample_no",
    )


def sample_rows_with_total(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    n: int = SAMPLE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Sample rows with :func:`draw_random_sample` and add each group's total row count as ``result_rows``."""
    row_counts = df.groupBy(*group_cols).agg(F.count("*").alias("result_rows"))
    return null_safe_join(
        draw_random_sample(df, group_cols, id_col, n, seed), row_counts, group_cols
    )


def first_distinct_values(
    df: DataFrame, group_cols: Sequence[str], order_col: str, n: int = SAMPLE_VALUES
) -> DataFrame:
    """Return the first ``n`` distinct entries of ``value`` per group, each with its minimum ``order_col``."""
    first_occurrences = df.groupBy(*group_cols, "value").agg(
        F.min(order_col).alias(order_col)
    )
    return top_n_per_group(
        first_occurrences, group_cols, [order_col, "value"], n, "position"
    )


def sample_values(
    df: DataFrame, columns: Sequence[str], order_col: str, n: int = SAMPLE_VALUES
) -> DataFrame:
    """Return the first ``n`` distinct values of each column as strings, including null, by first occurrence."""
    string_df = df.select(
        order_col, *[F.col(quote(name)).cast("string").alias(name) for name in columns]
    )
    unpivoted_df = string_df.unpivot(
        order_col, [quote(name) for name in columns], "column_name", "value"
    )
    return first_distinct_values(unpivoted_df, ["column_name"], order_col, n)
