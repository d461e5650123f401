"""Infer relationships from the values of string columns without shuffling free-text columns.

Each column is reduced to a mergeable MinHash sketch: the minimum hash per bucket, which is a uniform
sample of its distinct values. All values are then probed against the sketches map-side. This prunes
the pairs where far too much of the child's sample is missing from the parent. Only the columns of the
remaining pairs are shuffled and compared exactly on their full strings.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from facetwise.functions import quote
from facetwise.operators.joins import broadcast_or_salted_join, union_by_name
from facetwise.sources.tables import create_literal_df
from facetwise.sources.workspace import checkpoint

SKETCH_BUCKETS = 1024
# The probability of pruning a true pair is below exp(-_CONFIDENCE_EXPONENT), or one in 10**15.
_CONFIDENCE_EXPONENT = 35


class TextColumn(NamedTuple):
    id: int
    table: str
    column: str
    is_list: bool


def find_text_relationships(
    tables: Mapping[str, DataFrame], min_containment: float = 0.95
) -> DataFrame:
    """Find string columns with at least ``min_containment`` of their distinct values in a column of another table.

    Array elements count as individual values; nulls and empty strings are ignored. ``containment`` and ``coverage``
    are the ``shared`` values as a fraction of the child's and the parent's distinct values respectively. In
    ``join_type`` (child first), a side is MANY if it has duplicate values. Each child's candidates are ranked:
    matching column names first, then by coverage.
    """
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"The containment must be above 0 and at most 1, not {min_containment}"
        )
    columns = list_text_columns(tables)
    if not columns:
        raise ValueError("None of the tables has a text column")
    pairs_df = _compute_exact_overlaps(
        tables, find_candidate_columns(tables, columns, min_containment) or columns[:1]
    )

    def infer_cardinality(role: str) -> Column:
        return F.when(F.col(f"{role}_repeats"), "MANY").otherwise("ONE")

    candidates_df = pairs_df.filter(
        F.col("child_table") != F.col("parent_table")
    ).select(
        "child_table",
        "child_column",
        "parent_table",
        "parent_column",
        "shared",
        (F.col("shared") / F.col("child_values")).alias("containment"),
        (F.col("shared") / F.col("parent_values")).alias("coverage"),
        F.concat_ws(
            "_TO_", infer_cardinality("child"), infer_cardinality("parent")
        ).alias("join_type"),
    )
    rank_window = Window.partitionBy("child_table", "child_column").orderBy(
        F.col("child_column") != F.col("parent_column"),
        F.desc("coverage"),
        "parent_table",
        "parent_column",
    )
    return candidates_df.filter(F.col("containment") >= min_containment).withColumn(
        "rank", F.row_number().over(rank_window)
    )


def list_text_columns(tables: Mapping[str, DataFrame]) -> list[TextColumn]:
    """List the top-level string and string array columns, in table order."""
    columns = [
        (table, field.name, isinstance(field.dataType, ArrayType))
        for table, df in tables.items()
        for field in df.schema
        if isinstance(
            getattr(field.dataType, "elementType", field.dataType), StringType
        )
    ]
    return [TextColumn(column_id, *column) for column_id, column in enumerate(columns)]


def find_candidate_columns(
    tables: Mapping[str, DataFrame],
    columns: Sequence[TextColumn],
    min_containment: float,
) -> list[TextColumn]:
    """Return the columns that are the child or parent of any pair that the sketches cannot prune."""
    hashes_df = _unpivot_values(tables, columns).select(
        "id", F.xxhash64("value").alias("hash")
    )
    min_hashes_df = hashes_df.groupBy("id", F.pmod("hash", SKETCH_BUCKETS)).agg(
        F.min("hash").alias("hash")
    )
    sketches_df = checkpoint(min_hashes_df.select(F.col("id").alias("child"), "hash"))
    matched_df = broadcast_or_salted_join(
        hashes_df, sketches_df.select("hash"), ["hash"], "left_semi"
    ).distinct()
    # At most one row per column pair is collected. A column's match count with itself is its sample size.
    match_counts_df = (
        matched_df.join(sketches_df, "hash").groupBy("child", "id").count()
    )
    match_counts = {
        (child, parent): n for child, parent, n in match_counts_df.collect()
    }

    min_matches = {
        child: n - _max_missing_values(n, min_containment)
        for (child, parent), n in match_counts.items()
        if child == parent
    }
    if min(min_matches.values(), default=1) <= 0:
        return list(columns)
    table_by_id = {column.id: column.table for column in columns}
    pairs = [
        pair
        for pair, n in match_counts.items()
        if n >= min_matches[pair[0]] and table_by_id[pair[0]] != table_by_id[pair[1]]
    ]
    candidate_ids = {column_id for pair in pairs for column_id in pair}
    return [column for column in columns if column.id in candidate_ids]


def _max_missing_values(sample_size: int, min_containment: float) -> float:
    """Return an upper bound on how many of a child's sampled values may be missing from a true parent.

    While most buckets are empty, the sample is nearly the whole column. Beyond that, Bernstein's bound applies.
    """
    if sample_size <= SKETCH_BUCKETS / 16:
        return (1 - min_containment) * (2 * sample_size + 16)
    expected_missing = (1 - min_containment) * sample_size
    return (
        expected_missing
        + math.sqrt(2 * _CONFIDENCE_EXPONENT * expected_missing)
        + 2 * _CONFIDENCE_EXPONENT / 3
    )


def _compute_exact_overlaps(
    tables: Mapping[str, DataFrame], columns: Sequence[TextColumn]
) -> DataFrame:
    """Count the ``shared`` values per overlapping column pair, with each side's names, distinct count and duplicate flag.

    Each value is mapped to the set of columns containing it, so overlaps are sums over a few column sets.
    """
    column_sets_df = checkpoint(
        _unpivot_values(tables, columns)
        .groupBy("value", "id")
        .agg((F.count("*") > 1).alias("repeated"))
        .groupBy("value")
        .agg(F.sort_array(F.collect_list(F.struct("id", "repeated"))).alias("holders"))
        .groupBy("holders")
        .agg(F.count("*").alias("values"))
    )
    exploded_df = column_sets_df.select("*", F.inline("holders"))
    column_metadata = [column._asdict() for column in columns]
    metadata_df = create_literal_df(
        column_sets_df.sparkSession,
        column_metadata,
        "id int, table string, column string",
    )
    profiles_df = exploded_df.groupBy("id").agg(
        F.sum("values").alias("values"), F.bool_or("repeated").alias("repeats")
    )
    profiles_df = profiles_df.join(metadata_df, "id")

    pairs_df = exploded_df.select(
        F.col("id").alias("child_id"),
        F.explode("holders.id").alias("parent_id"),
        "values",
    )
    overlaps_df = pairs_df.groupBy("child_id", "parent_id").agg(
        F.sum("values").alias("shared")
    )
    for role in ("child", "parent"):
        overlaps_df = overlaps_df.join(
            profiles_df.toDF(*[f"{role}_{name}" for name in profiles_df.columns]),
            f"{role}_id",
        )
    return overlaps_df


def _unpivot_values(
    tables: Mapping[str, DataFrame], columns: Sequence[TextColumn]
) -> DataFrame:
    """Unpivot the columns into one ``(id, value)`` row per non-empty value. A table's scalar columns share one scan."""
    scans = []
    for table, table_columns in groupby(columns, lambda column: column.table):
        stack_args = []
        for column_id, _, name, is_list in table_columns:
            if is_list:
                scans.append(
                    tables[table].selectExpr(
                        f"{column_id} AS id", f"explode({quote(name)}) AS value"
                    )
                )
            else:
                stack_args.append(f"{column_id}, {quote(name)}")
        if stack_args:
            scans.append(
                tables[table].selectExpr(
                    f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (id, value)"
                )
            )
    return union_by_name(*scans).filter(F.col("value") != "")
