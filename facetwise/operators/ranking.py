"""Top-N selection. Each task keeps only its local top rows, which limits the shuffle for skewed groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetwise.functions import ColumnOrName
from facetwise.operators.ordered import with_row_number
from facetwise.operators.skew import get_max_rows_per_task
from facetwise.sources.workspace import checkpoint


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``."""
    if not partition_by:
        return limit_with_row_number(df.orderBy(*order_by), n, rank_col)
    ranked_df = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that sorts last by the ``order_by`` columns in ascending order."""
    return top_n_per_group(
        df, keys, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def limit_with_row_number(
    df: DataFrame, n: int, rank_col: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows of a sorted DataFrame, numbered from 1. Large results stay distributed."""
    if n <= get_max_rows_per_task(df):
        return (
            df.limit(n)
            .coalesce(1)
            .withColumn(rank_col, (F.monotonically_increasing_id() + 1).cast("int"))
        )
    # The IDs follow the sort order but are not consecutive. Checkpoint them because they are non-deterministic.
    indexed_df = checkpoint(df.withColumn("_order", F.monotonically_increasing_id()))
    top_df = (
        with_row_number(indexed_df, [], ["_order"], rank_col)
        .filter(F.col(rank_col) <= n)
        .drop("_order")
    )
    return top_df.withColumn(
        rank_col, F.col(rank_col).cast("int" if n < 2**31 else "bigint")
    ).orderBy(rank_col)
