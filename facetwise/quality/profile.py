"""Column profiles of source tables."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.functions import quote
from facetwise.operators.joins import union_by_name
from facetwise.sources.tables import create_literal_df

# HLL sketches with 2**14 buckets have a standard error of 0.8%, so a 5% error is over six standard errors.
_SKETCH_BITS = 14
_COLUMN_METADATA_SCHEMA = (
    "id int, table_name string, column_name string, position int, data_type string"
)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, type, exact row, null and distinct counts, and whether it is a candidate key.

    Columns are scanned separately, which reads each byte once in a columnar format, and columns of the same
    type share a shuffle. Each shuffled row carries a single value, regardless of how wide the tables are.
    """
    column_metadata = []
    scans_by_type = defaultdict(list)
    for name, df in tables.items():
        for position, (column, data_type) in enumerate(df.dtypes, start=1):
            column_id = len(column_metadata)
            scans_by_type[data_type].append(
                df.selectExpr(f"{column_id} AS id", f"{quote(column)} AS value")
            )
            column_metadata.append(
                {
                    "id": column_id,
                    "table_name": name,
                    "column_name": column,
                    "position": position,
                    "data_type": data_type,
                }
            )
    value_count_dfs = [
        union_by_name(*scans)
        .groupBy("id", "value")
        .count()
        .select("id", "count", F.isnull("value").alias("is_null"))
        for scans in scans_by_type.values()
    ]
    counts_df = (
        union_by_name(*value_count_dfs)
        .groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("is_null"), F.col("count"))).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
        )
    )
    row_count = F.col("row_count")
    return (
        create_literal_df(
            counts_df.sparkSession, column_metadata, _COLUMN_METADATA_SCHEMA
        )
        .join(counts_df, "id", "left")
        .drop("id")
        .fillna(0)
        .withColumn(
            "is_unique", (row_count > 0) & (row_count == F.col("distinct_count"))
        )
    )


def estimate_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact row and null counts and approximate distinct count, in one scan with no values shuffled."""
    column_stats = []
    for name in df.columns:
        value = F.col(quote(name))
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(value)).alias("null_count"),
                F.least(F.hll_sketch_estimate(sketch), F.count(value)).alias(
                    "approx_distinct"
                ),
            )
        )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
